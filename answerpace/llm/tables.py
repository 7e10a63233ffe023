"""Table helpers that the corpus operators share. All use built-in functions only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answerpace.functions.columns import ColumnOrName

_SAMPLE_HASH_RANGE = 1 << 52
_NUM_SALT_BUCKETS = 1024


def wrap_rows(df: DataFrame, **working: Column) -> DataFrame:
    """Put each row into a struct ``row``, where no name can clash with the ``working`` columns."""
    named = [column.alias(name) for name, column in working.items()]
    return df.select(F.struct("*").alias("row"), *named)


def unwrap_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`wrap_rows`. Each result replaces the column of its name, or else is appended."""
    columns = [
        results.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *columns, *[column.alias(name) for name, column in results.items()]
    )


def bounded_sample(df: DataFrame, key: ColumnOrName, size: int) -> DataFrame:
    """At most ``size`` rows, chosen by a hash of their unique ``key`` that is added as ``draw``.

    The choice does not depend on the order or partitioning of the rows. A filter thins them out
    first, so that the rows which meet in one task do not grow with the number of tasks.
    """
    return downsample_by_key(df, key, size).orderBy("draw").limit(size)


def downsample_by_key(df: DataFrame, key: ColumnOrName, size: int) -> DataFrame:
    """About twice ``size`` rows with a low ``draw``. Rows with one key stay or go together."""
    share = min(1.0, (2 * size + 100) / max(df.count(), 1))
    drawn = df.withColumn("draw", F.pmod(F.xxhash64(key), F.lit(_SAMPLE_HASH_RANGE)))
    return drawn.filter(F.col("draw") < int(share * _SAMPLE_HASH_RANGE))


def with_row_number(
    df: DataFrame, key: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a ``number``, gapless from 0 among the rows of each non-null ``key``.

    A key's rows are dealt to lanes by a hash of ``order``. Each lane is numbered on its own and
    moved up by the sizes of the lanes before it, so a hot key is spread over many tasks.
    """
    laned = df.withColumn("_lane", F.pmod(F.xxhash64(*order), F.lit(_NUM_SALT_BUCKETS)))
    before = F.sum("count").over(Window.partitionBy(key).orderBy("_lane")) - F.col(
        "count"
    )
    starts = (
        laned.groupBy(key, "_lane")
        .count()
        .select(key, "_lane", before.alias("_before"))
    )
    in_lane = F.row_number().over(Window.partitionBy(key, "_lane").orderBy(*order))
    return (
        laned.join(starts, [key, "_lane"])
        .withColumn("number", F.col("_before") + in_lane - 1)
        .drop("_lane", "_before")
    )
