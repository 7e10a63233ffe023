"""Joins that stay parallel when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerpace.functions.times import SECONDS_PER_DAY, period_number
from answerpace.operators.cleaning import union_by_name


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join on ``keys`` that lets Spark split skewed partitions.

    Adaptive query execution only splits a skewed join if both inputs come directly from a shuffle
    and nothing downstream relies on the join's partitioning. An aggregation or window on the same
    key, before or after the join, silently prevents that. Null-safe keys are shuffled by derived
    expressions, so this join never shares a partitioning with adjacent operators.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if not keys:
        raise ValueError("A join needs at least one key")
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_as_of(
    events: DataFrame, versions: DataFrame, key: str, event_ts: str, version_ts: str
) -> DataFrame:
    """Join each event to its key's latest version at or before the event time; nulls if none.

    ``versions`` must have at most one row per key and timestamp. Events and versions are unioned
    into one timeline, partitioned by key and day. Each day is sorted independently and starts with
    the latest version from earlier days, so a hot key is spread over many tasks.
    """
    value_columns = [
        column for column in versions.columns if column not in (key, version_ts)
    ]
    timeline = union_by_name(
        events.withColumn("_is_event", F.lit(True)),
        versions.select(
            key,
            F.col(version_ts).alias(event_ts),
            F.lit(False).alias("_is_event"),
            F.struct(version_ts, *value_columns).alias("_version"),
        ),
    ).withColumn("_day", period_number(event_ts, SECONDS_PER_DAY))

    earlier_days_window = (
        Window.partitionBy(key)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        timeline.groupBy(key, "_day")
        .agg(
            F.max("_version").alias("_closing"), F.max("_is_event").alias("_has_events")
        )
        .withColumn("_version", F.max("_closing").over(earlier_days_window))
        .filter("_has_events")
        .select(key, "_day", "_version")
    )
    # A carried-forward version has a null event timestamp, so it sorts first within its day.
    day_window = Window.partitionBy(key, "_day").orderBy(F.asc_nulls_first(event_ts))
    return (
        union_by_name(timeline, carried_forward)
        .withColumn("_version", F.max("_version").over(day_window))
        .filter("_is_event")
        .select(
            *events.columns,
            *[F.col("_version")[name].alias(name) for name in value_columns],
        )
    )
