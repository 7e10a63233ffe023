"""Alerts for questions that go unanswered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.times import MILLIS_PER_MINUTE
from answerpace.operators.cleaning import union_by_name
from answerpace.operators.joins import join_skewed
from answerpace.operators.threads import thread_times
from answerpace.sources.files import sink_overwrite
from answerpace.sources.keyed_table import KeyedTable
from answerpace.streaming.job import UpsertJob

_ALERTS_SCHEMA = "question_id bigint, asked_ts timestamp, deadline_ts timestamp"


class UnansweredAlerts(UpsertJob):
    """Maintains an alert for each question that was not answered by its deadline.

    Deadlines are checked against event time (the latest post creation time seen), never processing
    time. An alert is raised once event time passes the deadline, and retracted if an answer created
    by the deadline arrives late.

    Each batch processes only the threads it changed and a small watch list from the previous batch:
    unanswered questions that are not yet overdue, and the thread with the latest event time.
    """

    def __init__(self, spark: SparkSession, path: str, wait_minutes: int = 60) -> None:
        super().__init__(
            spark,
            path,
            KeyedTable(spark, f"{path}/alerts", _ALERTS_SCHEMA, ["question_id"]),
        )
        self.wait_millis = wait_minutes * MILLIS_PER_MINUTE

    def changes(self, source: DataFrame) -> DataFrame:
        return thread_times(source)

    def apply(self, batch: DataFrame, version: int) -> None:
        threads = changed = self.detach(batch)
        if version:
            watched = self.spark.read.schema(changed.schema).parquet(
                self._watch_list(version - 1)
            )
            threads = union_by_name(
                changed, join_skewed(watched, changed, ["question_id"], "left_anti")
            )
        max_event_millis = threads.agg(F.unix_millis(F.max("latest_ts"))).first()[0]
        max_event_ts = F.timestamp_millis(F.lit(max_event_millis).cast("long"))

        deadline = F.timestamp_millis(F.unix_millis("asked_ts") + self.wait_millis)
        is_unanswered = F.isnull("answered_ts") | (F.col("answered_ts") > deadline)
        should_watch = (is_unanswered & (deadline >= max_event_ts)) | (
            F.col("latest_ts") == max_event_ts
        )
        sink_overwrite(threads.filter(should_watch), self._watch_list(version))

        past_deadline = threads.filter(deadline < max_event_ts).withColumn(
            "deadline_ts", deadline
        )
        self.table.upsert(
            version, past_deadline.withColumn("is_removed", ~is_unanswered)
        )

    def _watch_list(self, version: int) -> str:
        """Return the watch list path, alternating by version so no batch overwrites its input."""
        return f"{self.path}/watch-list-{'odd' if version % 2 else 'even'}"
