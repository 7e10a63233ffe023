"""Operators on threads. A thread is a question and all of its answers, accepted or not."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.functions.columns import evaluate_once, uniform_hash
from answerpace.functions.times import parse_timestamp
from answerpace.schemas import ANSWER, QUESTION


def is_question() -> Column:
    """Return a predicate that matches question posts."""
    return F.col("posttypeid") == QUESTION


def is_answer() -> Column:
    """Return a predicate that matches answer posts."""
    return F.col("posttypeid") == ANSWER


def creation_time() -> Column:
    """Return a post's creation timestamp for use in a ``select``, parsed once even if reused."""
    return evaluate_once(parse_timestamp("creationdate"))


def dated_posts(posts: DataFrame) -> DataFrame:
    """Add ``created_ts`` and keep posts with a non-null id and a valid creation timestamp."""
    return posts.withColumn("created_ts", creation_time()).filter(
        F.col("id").isNotNull() & F.col("created_ts").isNotNull()
    )


def thread_times(posts: DataFrame) -> DataFrame:
    """Compute the first question, first answer and latest post timestamps per ``question_id``.

    ``asked_ts`` is null if a thread has only answers, and ``answered_ts`` is null if it has none.
    Posts outside any thread are grouped under a null id, so the maximum ``latest_ts`` is that of
    the latest post overall. This is a single aggregation with no join, and supports streaming.
    """
    thread_id = F.when(is_question(), F.col("id")).when(is_answer(), F.col("parentid"))
    created_ts = F.col("created_ts")
    return (
        dated_posts(posts)
        .groupBy(thread_id.alias("question_id"))
        .agg(
            F.min(F.when(is_question(), created_ts)).alias("asked_ts"),
            F.min(F.when(is_answer(), created_ts)).alias("answered_ts"),
            F.max(created_ts).alias("latest_ts"),
        )
    )


def sample_threads(posts: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Deterministically sample whole threads, keeping all columns and adding ``thread_id``.

    Selection depends only on a hash of the seed and thread id, so it needs no shuffle and is
    independent of other rows. A larger fraction yields a superset of any smaller sample.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The fraction must lie between 0 and 1")
    thread_id = F.coalesce(F.when(is_answer(), F.col("parentid")), F.col("id"))
    return posts.withColumn("thread_id", thread_id).filter(
        F.col("thread_id").isNotNull() & (uniform_hash(seed, "thread_id") < fraction)
    )
