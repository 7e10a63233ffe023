"""Approximate dashboard metrics computed from mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerpace.functions.times import utc_month
from answerpace.operators.pairs import drop_ownerless, kept_pairs, kept_pairs_by_tag
from answerpace.operators.quantiles import estimate_quantiles
from answerpace.operators.threads import is_answer

DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# 2**14 HyperLogLog registers take 16 KB and give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14

_SKETCH_MERGE_TASKS = 1_024


def tag_delay_quantiles(posts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delay per tag, with a rank error of at most 0.5 percent."""
    pairs = kept_pairs_by_tag(posts)
    estimates = estimate_quantiles(pairs, ["tag"], "delay_seconds", DELAY_QUANTILES)
    return estimates.withColumnRenamed("weight_total", "pair_count")


def monthly_responder_sketches(posts: DataFrame) -> DataFrame:
    """Return the exact ``pair_count`` and an HLL ``sketch`` of responders per answer month."""
    return (
        kept_pairs(posts)
        .groupBy(utc_month("answer_ts").alias("answer_month"))
        .agg(
            F.sum("weight").alias("pair_count"),
            F.hll_sketch_agg("owneruserid", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def distinct_responders(sketches: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Estimate monthly, trailing and cumulative distinct responders from the monthly sketches."""
    # There is one small row per calendar month, so an unpartitioned window is safe.
    month_window = Window.orderBy(F.year("answer_month") * 12 + F.month("answer_month"))
    windows = {
        "month_responders": month_window.rangeBetween(0, 0),
        "trailing_responders": month_window.rangeBetween(1 - trailing_months, 0),
        "responders_to_date": month_window.rangeBetween(Window.unboundedPreceding, 0),
    }
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(name)
        for name, window in windows.items()
    ]
    return sketches.select("answer_month", "pair_count", *estimates)


def frequent_responders(posts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find authors of at least ``min_share`` of all answers without shuffling by author.

    The frequent-items sketch is sized to keep the error below ``min_share / 4`` for any input
    order. Filtering at ``0.75 * min_share`` therefore includes every author at or above
    ``min_share`` and none below half of it. Partial sketches are merged in two stages so that no
    single task receives all of them.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(12 / min_share)
    sketch_size = F.lit(max_items_tracked)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("owneruserid"), sketch_size
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), sketch_size
    )
    top_items = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_k))
    return (
        drop_ownerless(posts.filter(is_answer()))
        .select(
            "owneruserid",
            (F.spark_partition_id() % _SKETCH_MERGE_TASKS).alias("merger"),
        )
        .groupBy("merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("answers"))
        # Group by a constant so empty input yields no rows; Spark cannot combine zero sketches.
        .groupBy(F.lit("all"))
        .agg(top_items.alias("top"), F.sum("answers").alias("total_answers"))
        .select(
            F.inline("top").alias("owneruserid", "estimated_answers"), "total_answers"
        )
        .filter(F.col("estimated_answers") >= 0.75 * min_share * F.col("total_answers"))
    )
