"""Sessionization of each author's answers by inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerpace.functions.times import (
    MILLIS_PER_MINUTE,
    SECONDS_PER_MINUTE,
    delay_millis,
    period_number,
)
from answerpace.operators.cleaning import union_by_name
from answerpace.operators.pairs import drop_ownerless
from answerpace.operators.threads import dated_posts, is_answer
from answerpace.sources.keyed_table import KeyedTable
from answerpace.streaming.copies import deduplicate_stream
from answerpace.streaming.job import UpsertJob
from answerpace.workspace import materialize

_SESSIONS = "owneruserid bigint, session_start timestamp, session_end timestamp, answer_count bigint"


def merge_sessions(sessions: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge an author's sessions, or single answers, that are at most ``gap_minutes`` apart.

    Sessions that start in the same time bucket of that length always merge, so they are aggregated
    first. This limits the window to one row per bucket, however many answers an author has.
    """
    session_aggs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("answer_count").alias("answer_count"),
    ]
    time_bucket = period_number("session_start", gap_minutes * SECONDS_PER_MINUTE)
    author_window = Window.partitionBy("owneruserid").orderBy("session_start")
    prior_end = F.max("session_end").over(
        author_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        delay_millis(prior_end, "session_start") > gap_minutes * MILLIS_PER_MINUTE
    )
    return (
        sessions.groupBy("owneruserid", time_bucket.alias("slot"))
        .agg(*session_aggs)
        .withColumn("after_pause", exceeds_gap)
        .withColumn("session", F.count_if("after_pause").over(author_window))
        .groupBy("owneruserid", "session")
        .agg(*session_aggs)
        .drop("session")
    )


class AnswerSessions(UpsertJob):
    """Maintains each author's sessions, including open ones. A late answer may merge two sessions.

    Spark's built-in session windows require a watermark, which would drop very late answers.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 30) -> None:
        keys = ["owneruserid", "session_start"]
        super().__init__(
            spark, path, KeyedTable(spark, f"{path}/sessions", _SESSIONS, keys)
        )
        self.gap_minutes = gap_minutes

    def changes(self, source: DataFrame) -> DataFrame:
        answers = drop_ownerless(dated_posts(source.filter(is_answer())))
        return deduplicate_stream(answers.select("id", "owneruserid", "created_ts"))

    def apply(self, batch: DataFrame, version: int) -> None:
        answers = self.detach(batch.drop("id"))
        activity_ranges = answers.groupBy(F.col("owneruserid").alias("author")).agg(
            F.min("created_ts").alias("first_ts"), F.max("created_ts").alias("last_ts")
        )
        gap_millis = self.gap_minutes * MILLIS_PER_MINUTE
        join_conditions = [
            F.col("owneruserid") == F.col("author"),
            delay_millis("session_end", "first_ts") <= gap_millis,
            delay_millis("last_ts", "session_start") <= gap_millis,
        ]
        nearby_sessions = self.table.read(version - 1).join(
            activity_ranges, join_conditions, "left_semi"
        )
        nearby_sessions = materialize(nearby_sessions, "nearby-sessions")
        new_sessions = answers.select(
            "owneruserid",
            F.col("created_ts").alias("session_start"),
            F.col("created_ts").alias("session_end"),
            F.lit(1).alias("answer_count"),
        )
        merged = merge_sessions(
            union_by_name(nearby_sessions, new_sessions), self.gap_minutes
        )
        self.table.replace(version, nearby_sessions, merged)
