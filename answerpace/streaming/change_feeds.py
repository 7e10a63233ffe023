"""Streaming jobs that consume the post and profile change feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.times import utc_hour_start
from answerpace.maintenance.batches import CHANGE_ORDER
from answerpace.operators.ordering import latest_per_key
from answerpace.sources.keyed_table import KeyedTable
from answerpace.streaming.copies import deduplicate_stream
from answerpace.streaming.job import UpsertJob

_PROFILES_SCHEMA = (
    "user_id bigint, reputation bigint, displayname string, location string, "
    "changed_at timestamp, change_id bigint"
)
_HOURLY_STATS_SCHEMA = (
    "window_start timestamp, change_count bigint, posts_touched bigint, delete_count bigint, "
    "late_count bigint, last_received_at timestamp"
)


class LatestProfiles(UpsertJob):
    """Maintains each user's latest profile. A late-arriving change never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            KeyedTable(spark, f"{path}/profiles", _PROFILES_SCHEMA, ["user_id"]),
        )

    def changes(self, source: DataFrame) -> DataFrame:
        profiles = source.withColumnRenamed("id", "user_id").select(
            self.table.schema.names
        )
        return latest_per_key(profiles, ["user_id"], CHANGE_ORDER)


class ChangeWindows(UpsertJob):
    """Maintains hourly aggregates of the post change feed, updating them as late changes arrive.

    A change is late if it was received after the end of the hour in which it was made.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            KeyedTable(spark, f"{path}/hours", _HOURLY_STATS_SCHEMA, ["window_start"]),
        )

    def changes(self, source: DataFrame) -> DataFrame:
        # Streaming does not support exact distinct counts. Explode each change into two rows, one
        # for its change id and one for its post id, and deduplicate them before counting.
        is_change = F.col("fact") == 0
        detail_cols = ["is_deleted", "received_at"]
        exploded = source.select(
            utc_hour_start("changed_at").alias("window_start"),
            F.posexplode(F.array("change_id", "id")).alias("fact", "subject"),
            *detail_cols,
        )
        exploded = exploded.withColumns(
            {name: F.when(is_change, F.col(name)) for name in detail_cols}
        )
        is_late = utc_hour_start("received_at") > F.col("window_start")
        return (
            deduplicate_stream(exploded, ["window_start", "fact", "subject"])
            .groupBy("window_start")
            .agg(
                F.count_if(is_change).alias("change_count"),
                F.count_if(~is_change).alias("posts_touched"),
                F.count_if("is_deleted").alias("delete_count"),
                F.count_if(is_late).alias("late_count"),
                F.max("received_at").alias("last_received_at"),
            )
        )
