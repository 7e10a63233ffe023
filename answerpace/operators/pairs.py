"""Pairing questions with their accepted answers.

A *pair* is a question row joined to the row of its accepted answer. Ids are not unique, so
duplicate rows produce every combination. A pair is *kept* if its answer has an author, the
*responder*, and was posted more than the minimum delay after the question.

Jobs that only aggregate pairs use *weighted* pairs, in which ``weight`` is the number of pairs a
row represents. Duplicates are aggregated before the join, so a million duplicates on each side
produce one joined row instead of a trillion.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.functions.text import tag_list
from answerpace.functions.times import (
    MILLIS_PER_MINUTE,
    SECONDS_PER_MINUTE,
    delay_millis,
    delay_seconds,
)
from answerpace.operators.threads import creation_time, is_answer, is_question

# Minimum delay of 18 seconds. Any faster answer must have been prepared in advance.
MIN_DELAY_MINUTES = 0.3

# Optional pair columns, mapped to their source columns in the question or answer.
QUESTION_DETAILS = {"asker_id": "owneruserid", "tags": "tags"}
ANSWER_DETAILS = {"answer_score": "score"}


class DelayUnit(NamedTuple):
    """The delay column for a given precision, and its units per minute."""

    column: str
    per_minute: int


PRECISIONS = {
    "second": DelayUnit("delay_seconds", SECONDS_PER_MINUTE),
    "millisecond": DelayUnit("delay_ms", MILLIS_PER_MINUTE),
}


def select_questions(posts: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select questions as ``question_id, acceptedanswerid, question_ts`` and any extra columns."""
    return posts.filter(is_question()).select(
        F.col("id").alias("question_id"),
        "acceptedanswerid",
        creation_time().alias("question_ts"),
        *extra_columns,
    )


def select_answers(posts: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select answers as ``answer_id, answer_ts, owneruserid`` and any extra columns."""
    return posts.filter(is_answer()).select(
        F.col("id").alias("answer_id"),
        creation_time().alias("answer_ts"),
        "owneruserid",
        *extra_columns,
    )


def join_accepted_answers(
    questions: DataFrame,
    answers: DataFrame,
    precision: str = "second",
    how: str = "inner",
) -> DataFrame:
    """Join questions to their accepted answers and compute the delays.

    Null and unmatched ids produce no pair, unless ``how`` is ``left``.
    """
    pairs = questions.join(
        answers, F.col("acceptedanswerid") == F.col("answer_id"), how
    )
    return with_delays(pairs, precision)


def with_delays(pairs: DataFrame, precision: str = "second") -> DataFrame:
    """Add ``delay_ms``, ``delay_seconds`` and ``time_delta`` (in minutes, at ``precision``)."""
    unit = PRECISIONS[precision]
    return (
        pairs.withColumn("delay_ms", delay_millis("question_ts", "answer_ts"))
        .withColumn("delay_seconds", delay_seconds("question_ts", "answer_ts"))
        .withColumn("time_delta", F.col(unit.column) / unit.per_minute)
    )


def pairing_key() -> Column:
    """Return a post's join key: a question's accepted answer id, an answer's own id, else null."""
    return F.when(is_question(), F.col("acceptedanswerid")).when(
        is_answer(), F.col("id")
    )


def exceeds_min_delay(min_delay_minutes: float = MIN_DELAY_MINUTES) -> Column:
    """Return whether a pair's delay strictly exceeds the minimum; null if the delay is null."""
    return F.col("time_delta") > min_delay_minutes


def filter_min_delay(
    pairs: DataFrame, min_delay_minutes: float = MIN_DELAY_MINUTES
) -> DataFrame:
    """Keep pairs whose delay strictly exceeds the minimum. Pairs with invalid dates are dropped."""
    return pairs.filter(exceeds_min_delay(min_delay_minutes))


def drop_ownerless(pairs: DataFrame) -> DataFrame:
    """Drop pairs whose answer has no author."""
    return pairs.filter(F.col("owneruserid").isNotNull())


def accepted_pairs(posts: DataFrame, precision: str = "second") -> DataFrame:
    """Return one row per pair, unfiltered, with both timestamps and delays at both precisions."""
    return join_accepted_answers(
        select_questions(posts), select_answers(posts), precision
    ).select(
        "question_id",
        "answer_id",
        "owneruserid",
        "question_ts",
        "answer_ts",
        "delay_ms",
        "delay_seconds",
        "time_delta",
    )


def weighted_pairs(
    posts: DataFrame, *details: str, precision: str = "second", how: str = "inner"
) -> DataFrame:
    """Return all pairs, weighted. ``details`` may add ``question_id`` and the optional columns."""
    if unknown := set(details) - {"question_id", *QUESTION_DETAILS, *ANSWER_DETAILS}:
        raise ValueError(f"Unknown pair details: {sorted(unknown)}")

    def get_detail_columns(column_map: dict[str, str]) -> list[Column]:
        return [
            F.col(column_map[name]).alias(name)
            for name in details
            if name in column_map
        ]

    questions = select_questions(posts, *get_detail_columns(QUESTION_DETAILS))
    if "question_id" not in details:
        questions = questions.drop("question_id")
    answers = select_answers(posts, *get_detail_columns(ANSWER_DETAILS))
    pairs = join_accepted_answers(
        _count_copies(questions, "_questions"),
        _count_copies(answers, "_answers"),
        precision,
        how,
    )
    weight = F.col("_questions") * F.coalesce("_answers", F.lit(1))
    return pairs.withColumn("weight", weight).drop("_questions", "_answers")


def kept_pairs(
    posts: DataFrame,
    *details: str,
    precision: str = "second",
    min_delay_minutes: float = MIN_DELAY_MINUTES,
) -> DataFrame:
    """Return the weighted pairs that have a responder and exceed the minimum delay."""
    pairs = weighted_pairs(posts, *details, precision=precision)
    return drop_ownerless(filter_min_delay(pairs, min_delay_minutes))


def kept_pairs_by_tag(posts: DataFrame) -> DataFrame:
    """Explode :func:`kept_pairs` into one row per pair and question ``tag``."""
    return (
        kept_pairs(posts, "tags")
        .withColumn("tag", F.explode(tag_list("tags")))
        .drop("tags")
    )


def _count_copies(df: DataFrame, name: str) -> DataFrame:
    """Deduplicate rows, storing each row's occurrence count in column ``name``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(name))
