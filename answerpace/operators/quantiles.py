"""Exact and approximate quantiles of weighted integers.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. Here
:func:`value_positions` computes the positions of each distinct value in its sorted group, and
every order statistic is then an ordinary aggregate over those rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.functions.means import weighted_total
from answerpace.operators.ordering import integer_band, with_running_total


def value_positions(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Aggregate weighted rows into one row per group and distinct non-null ``value``.

    Each value occupies ``weight`` of the group's ``weight_total`` positions, starting at the
    zero-based offset ``weight_before``.
    """
    histogram = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.sum("weight").alias("weight"))
    )
    return with_running_total(histogram, keys, value, integer_band(value))


def quantile(value: str, probability: float) -> Column:
    """Aggregate :func:`value_positions` rows into an exact, linearly interpolated quantile."""
    position = (F.col("weight_total") - 1) * probability
    lower = F.max(F.when(F.col("weight_before") <= F.floor(position), F.col(value)))
    upper = F.max(F.when(F.col("weight_before") <= F.ceil(position), F.col(value)))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def trimmed_mean(value: str, trim_divisor: int) -> Column:
    """Aggregate :func:`value_positions` rows into a mean, trimming ``1 / trim_divisor`` per tail."""
    total = F.col("weight_total")
    start = F.col("weight_before")
    trim_count = F.call_function("div", total, F.lit(trim_divisor))
    overlap = F.least(start + F.col("weight"), total - trim_count) - F.greatest(
        start, trim_count
    )
    retained_weight = F.greatest(overlap, F.lit(0))
    return weighted_total(value, retained_weight).cast("double") / F.sum(
        retained_weight
    )


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    rank_error: float = 0.005,
) -> DataFrame:
    """Return each group's exact ``weight_total`` and an approximate quantile per named probability.

    Each estimate is off by at most ``rank_error`` of the group's rows. Spark's sketch does not
    support weights, so each weight is decomposed into powers of two, with one sketch per power.
    Weighted, evenly spaced quantiles of these few sketches approximate the group's distribution.
    """
    num_points = int(1 / rank_error)
    grid = [(i + 0.5) / num_points for i in range(num_points)]
    sketches = (
        df.withColumn(
            "_bit", F.explode(F.sequence(F.lit(0), F.length(F.bin("weight")) - 1))
        )
        .filter(F.getbit("weight", "_bit") == 1)
        .groupBy(*keys, "_bit")
        .agg(
            F.percentile_approx(value, grid, 10 * num_points).alias("_points"),
            F.call_function("shiftleft", F.count(value), F.col("_bit")).alias(
                "_weight"
            ),
        )
    )
    estimates = F.percentile("_point", list(probabilities.values()), F.col("_weight"))
    return (
        sketches.select(
            *keys, "_weight", F.posexplode("_points").alias("_index", "_point")
        )
        .groupBy(*keys)
        .agg(
            F.sum(F.when(F.col("_index") == 0, F.col("_weight"))).alias("weight_total"),
            *[
                F.rint(estimates[i]).cast("long").alias(name)
                for i, name in enumerate(probabilities)
            ],
        )
    )
