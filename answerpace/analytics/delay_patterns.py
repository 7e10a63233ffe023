"""Distribution of accepted-answer delays, overall and by calendar period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answerpace.functions.means import weighted_count
from answerpace.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    iso_weekday,
    utc_date,
    utc_hour,
)
from answerpace.operators.joins import join_skewed
from answerpace.operators.pairs import exceeds_min_delay, kept_pairs, weighted_pairs
from answerpace.operators.quantiles import quantile, value_positions
from answerpace.operators.responders import delay_stats, roll_up_stats
from answerpace.workspace import materialize


def median_minutes() -> Column:
    """Aggregate the ``value_positions`` of ``delay_seconds`` into a median in minutes."""
    return (quantile("delay_seconds", 0.5) / SECONDS_PER_MINUTE).alias("median_minutes")


def delay_histogram(posts: DataFrame) -> DataFrame:
    """Count all pairs by delay in seconds, rounded down to a power of two (-1 if negative)."""
    delay = F.col("delay_seconds")
    power_of_two = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(delay)) - 1
    )
    bucket = F.when(delay > 0, power_of_two).when(delay == 0, 0).otherwise(-1)
    bucket_counts = (
        weighted_pairs(posts)
        .filter(delay.isNotNull())
        .groupBy(bucket.alias("bucket_seconds"))
        .agg(
            F.sum("weight").alias("pair_count"),
            weighted_count(exceeds_min_delay()).alias("over_floor"),
        )
    )
    # There are at most 65 buckets, so an unpartitioned window is safe.
    cumulative_count = F.sum("pair_count").over(Window.orderBy("bucket_seconds"))
    total_count = F.sum("pair_count").over(Window.partitionBy())
    return bucket_counts.withColumn("cumulative_share", cumulative_count / total_count)


def calendar_rollup(posts: DataFrame) -> DataFrame:
    """Roll up counts and mean and median delay by question day, month and year, and overall."""
    keys = ["grain", "period_name"]
    day = utc_date("question_ts").cast("string").alias("day")
    pairs = kept_pairs(posts).select(day, "owneruserid", "delay_seconds", "weight")
    pairs = _explode_periods(materialize(pairs, "pairs"))
    totals = roll_up_stats(delay_stats(pairs, *keys, "owneruserid"), *keys)
    medians = (
        value_positions(pairs, keys, "delay_seconds")
        .groupBy(keys)
        .agg(median_minutes())
    )
    return join_skewed(totals, medians, keys).select(
        *keys, "pair_count", "responders", "mean_time_delta", "median_minutes"
    )


def delay_by_weekday_hour(posts: DataFrame) -> DataFrame:
    """Return delay statistics by the question's UTC weekday and hour, for all 168 combinations."""
    keys = ["iso_weekday", "utc_hour"]
    pairs = kept_pairs(posts).withColumns(
        {"iso_weekday": iso_weekday("question_ts"), "utc_hour": utc_hour("question_ts")}
    )
    within_hour_count = weighted_count(F.col("delay_seconds") <= SECONDS_PER_HOUR)
    hourly_stats = (
        value_positions(pairs, keys, "delay_seconds")
        .groupBy(keys)
        .agg(
            F.sum("weight").alias("pair_count"),
            median_minutes(),
            (within_hour_count / F.sum("weight")).alias("within_hour_share"),
        )
    )
    all_hours = posts.sparkSession.range(1, 8, numPartitions=1).select(
        F.col("id").cast("int").alias("iso_weekday"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("utc_hour"),
    )
    return join_skewed(all_hours, hourly_stats, keys, "left").fillna({"pair_count": 0})


def _explode_periods(pairs: DataFrame) -> DataFrame:
    """Explode pairs to one row per ``grain`` (day, month, year, all) with its ``period_name``."""
    day = F.col("day")
    period_names = {
        "day": day,
        "month": F.substring_index(day, "-", 2),
        "year": F.substring_index(day, "-", 1),
        "all": F.lit("all"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), name.alias("period_name"))
        for grain, name in period_names.items()
    ]
    return pairs.select("*", F.inline(F.array(*periods)))
