"""Running totals, ranks and top-N rows over groups of any size.

A plain window processes a whole group in one task. Here each group is split into *bands*,
consecutive ranges of the sort key. Each band is sorted independently, and only one summary row per
band goes through a window over the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from answerpace.functions.columns import ColumnOrName
from answerpace.operators.cleaning import union_by_name
from answerpace.operators.joins import join_skewed


def integer_band(value: ColumnOrName) -> Column:
    """Bucket integers into bands of 65,536, which bounds the distinct values per band."""
    return F.shiftright(value, 16)


def log_band(value: ColumnOrName, steps: int = 1024) -> Column:
    """Bucket values into logarithmic bands, each about ``1 / steps`` wider than the last.

    Fewer than ``90 * steps`` bands cover all 64-bit values.
    """
    return F.signum(value) * F.floor(F.log1p(F.abs(value)) * steps)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    band: Column,
    weight: str = "weight",
) -> DataFrame:
    """Add ``weight_before``, the exclusive running total, and ``weight_total``, the group total.

    ``order_by`` must be unique within a group, and ``band`` must be non-decreasing in that order.
    """
    running_sum = F.sum(weight).over(
        Window.partitionBy(*keys, "_band").orderBy(order_by)
    )
    return (
        _with_band_offsets(df, keys, order_by, band, F.col(weight))
        .withColumn("weight_before", F.col("_offset") + running_sum - F.col(weight))
        .drop("_band", "_offset")
    )


def with_continuous_rank(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add the ``rank`` of ``value`` in its group. Cheaper than :func:`with_rank` with few ties."""
    rank_in_band = F.rank().over(Window.partitionBy(*keys, "_band").orderBy(value))
    banded = _with_band_offsets(df, keys, value, log_band(value, steps=16), F.lit(1))
    return banded.select(*df.columns, (F.col("_offset") + rank_in_band).alias("rank"))


def with_rank(df: DataFrame, mean: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Rank rows by an ascending ``exact_mean`` key within each group.

    Adds ``rank`` (1-based, with gaps after ties), ``ties`` (the number of rows with that rank) and
    ``ranked`` (the group's row count). Ties are aggregated before sorting, so any number of rows
    may share a value.
    """
    keyed = df.withColumn("_mean", mean)
    value_counts = keyed.groupBy(*keys, "_mean").agg(F.count("*").alias("ties"))
    band = log_band(F.col("_mean.whole") + F.col("_mean.fraction"))
    ranks = with_running_total(value_counts, keys, "_mean", band, "ties").select(
        *keys,
        "_mean",
        (F.col("weight_before") + 1).alias("rank"),
        "ties",
        F.col("weight_total").alias("ranked"),
    )
    return join_skewed(keyed, ranks, [*keys, "_mean"]).drop("_mean")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    band: Column,
    values: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct with the preceding row's ``values``; null for a group's first row.

    ``order_by`` must be unique within a group, and ``band`` must be non-decreasing in that order.
    """
    banded = df.withColumns({"_band": band, "_row": F.struct(*order_by, *values)})
    carried_forward = (
        banded.groupBy(*keys, "_band")
        .agg(F.max("_row").alias("_last"))
        .withColumn(
            "_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_band"))
        )
    )
    previous_in_band = F.lag("_row").over(
        Window.partitionBy(*keys, "_band").orderBy(*order_by)
    )
    return join_skewed(banded, carried_forward, [*keys, "_band"]).select(
        *df.columns, F.coalesce(previous_in_band, "_last").alias("previous")
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``place``.

    Spark applies the limit in every task before the shuffle, so a large group shuffles at most
    ``limit`` rows per task. It does so up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= limit
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key. Tied rows must be identical.

    Partial aggregation runs before the shuffle, so hot keys add no cost. Also supports streaming.
    """
    value_columns = [column for column in df.columns if column not in keys]
    if len(order_by) == 1:
        # One aggregate per column lets Spark prune unused columns and aggregate without sorting.
        latest_values = [
            F.max_by(column, order_by[0]).alias(column) for column in value_columns
        ]
        return df.groupBy(*keys).agg(*latest_values).select(df.columns)
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_row")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_row.*").select(df.columns)


def _with_band_offsets(
    df: DataFrame, keys: Sequence[str], order_by: str, band: Column, weight: Column
) -> DataFrame:
    """Add each row's ``_band``, the total weight of preceding bands and its group's total weight.

    Each band's summary is unioned in as an extra row. Unlike a join, this reuses the shuffle and
    sort already required to order the band.
    """
    banded = df.withColumn("_band", band)
    group_window = Window.partitionBy(*keys).orderBy("_band")
    summaries = (
        banded.groupBy(*keys, "_band")
        .agg(F.sum(weight).alias("_size"))
        .select(
            *keys,
            "_band",
            (F.sum("_size").over(group_window) - F.col("_size")).alias("_before"),
            F.sum("_size").over(_unbounded_frame(group_window)).alias("_total"),
        )
    )
    band_window = _unbounded_frame(Window.partitionBy(*keys, "_band").orderBy(order_by))
    return (
        union_by_name(banded, summaries)
        .withColumn("_offset", F.max("_before").over(band_window))
        .withColumn("weight_total", F.max("_total").over(band_window))
        .filter(F.isnull("_before"))
        .drop("_before", "_total")
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
