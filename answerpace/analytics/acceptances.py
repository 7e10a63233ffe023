"""Acceptance timing and churn metrics.

Posts store only the current accepted answer, so the history is rebuilt from the change log. A
question's initial state is the maximum accepted answer id across its rows in posts, and each
non-delete change sets a new state. Duplicate and out-of-order changes do not affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.functions.means import mean_minutes, weighted_total
from answerpace.functions.times import (
    MILLIS_PER_MINUTE,
    SECONDS_PER_HOUR,
    delay_millis,
    delay_seconds,
    period_number,
)
from answerpace.maintenance.batches import CHANGE_ORDER
from answerpace.operators.cleaning import union_by_name
from answerpace.operators.joins import join_skewed
from answerpace.operators.ordering import with_previous
from answerpace.operators.threads import dated_posts, is_answer, is_question
from answerpace.workspace import materialize

EVENT_KINDS = (
    "accepted",
    "withdrawn",
    "moved_slower",
    "moved_faster",
    "moved_equal",
    "moved_unknown",
)


def acceptance_times(posts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per change that accepted an answer, including acceptances later withdrawn.

    ``answer_seconds`` is the delay from question to answer and ``acceptance_seconds`` from answer
    to acceptance. No minimum delay is applied, and each is null if either of its timestamps is
    missing or invalid.
    """
    accepted = _acceptance_events(posts, changes).filter(F.isnotnull("answer_id"))
    versions = _all_post_versions(posts, changes)
    events = _with_creation_time(
        accepted, versions.filter(is_question()), "question_id", "question_ts"
    )
    return _with_creation_time(
        events, versions.filter(is_answer()), "answer_id", "answer_ts"
    ).select(
        "change_id",
        "question_id",
        "answer_id",
        F.col("changed_at").alias("accepted_ts"),
        delay_seconds("question_ts", "answer_ts").alias("answer_seconds"),
        delay_seconds("answer_ts", "changed_at").alias("acceptance_seconds"),
    )


def acceptance_churn(posts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the event count, question count and mean shift for each of ``EVENT_KINDS``.

    The shift is the creation time of the newly accepted answer minus that of the previous one.
    ``question_share`` is relative to all questions that ever had an accepted answer.
    """
    versions = _all_post_versions(posts, changes)
    answers = versions.filter(is_answer())
    events = _with_creation_time(
        _acceptance_events(posts, changes), answers, "answer_id", "new_ts"
    )
    events = _with_creation_time(events, answers, "earlier_id", "old_ts")
    shift = delay_millis("old_ts", "new_ts")
    counts = events.groupBy(_event_kind(shift).alias("event_kind")).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("question_id").alias("questions"),
        mean_minutes(
            weighted_total(shift, F.lit(1)), F.count(shift), MILLIS_PER_MINUTE
        ).alias("mean_shift_minutes"),
    )
    event_kinds = (
        versions.filter(is_question() & F.isnotnull("acceptedanswerid"))
        .agg(F.count_distinct("id").alias("ever_accepted"))
        .withColumn("event_kind", F.explode(F.lit(list(EVENT_KINDS))))
    )
    return event_kinds.join(counts, "event_kind", "left").select(
        "event_kind",
        F.zeroifnull("event_count").alias("event_count"),
        F.zeroifnull("questions").alias("questions"),
        F.try_divide(F.zeroifnull("questions"), "ever_accepted").alias(
            "question_share"
        ),
        "mean_shift_minutes",
    )


def _acceptance_events(posts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return accepted-answer transitions from ``earlier_id`` to ``answer_id`` (both nullable)."""
    states = (
        changes.filter(~F.col("is_deleted") & is_question())
        .select("id", *CHANGE_ORDER, "acceptedanswerid")
        .toDF("question_id", *CHANGE_ORDER, "answer_id")
        .distinct()
    )
    hour_bucket = period_number("changed_at", SECONDS_PER_HOUR)
    states = with_previous(
        states, ["question_id"], CHANGE_ORDER, hour_bucket, ["answer_id"]
    )
    initial_states = (
        posts.filter(is_question() & F.isnotnull("acceptedanswerid"))
        .groupBy(F.col("id").alias("question_id"))
        .agg(F.max("acceptedanswerid").alias("loaded_id"))
    )
    is_first = F.isnull("previous")
    previous_id = F.when(is_first, F.col("loaded_id")).otherwise(
        F.col("previous.answer_id")
    )
    events = (
        join_skewed(states, initial_states, ["question_id"], "left")
        .select(
            "question_id", *CHANGE_ORDER, "answer_id", previous_id.alias("earlier_id")
        )
        .filter(~F.col("answer_id").eqNullSafe(F.col("earlier_id")))
    )
    return materialize(events, "acceptance-events")


def _all_post_versions(posts: DataFrame, changes: DataFrame) -> DataFrame:
    columns = ["id", "posttypeid", "acceptedanswerid", "creationdate"]
    return union_by_name(
        posts.select(columns), changes.filter(~F.col("is_deleted")).select(columns)
    )


def _with_creation_time(
    events: DataFrame, versions: DataFrame, key: str, name: str
) -> DataFrame:
    """Add column ``name`` with the earliest valid creation time of the post with id ``key``."""
    creation_times = (
        dated_posts(versions).groupBy("id").agg(F.min("created_ts")).toDF(key, name)
    )
    return join_skewed(events, creation_times, [key], "left")


def _event_kind(shift: Column) -> Column:
    return (
        F.when(F.isnull("earlier_id"), "accepted")
        .when(F.isnull("answer_id"), "withdrawn")
        .when(shift > 0, "moved_slower")
        .when(shift < 0, "moved_faster")
        .when(shift == 0, "moved_equal")
        .otherwise("moved_unknown")
    )
