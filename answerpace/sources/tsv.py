"""Sorted, headerless, unquoted tab-separated reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from answerpace.functions.columns import ColumnOrName
from answerpace.functions.text import format_delimited
from answerpace.sources.files import sink_overwrite
from answerpace.sources.text import scan_numbered_lines
from answerpace.workspace import checkpoint


def sink_tsv(
    df: DataFrame,
    path: str,
    order_by: Sequence[ColumnOrName],
    single_file: bool = True,
    fields: Sequence[ColumnOrName] | None = None,
) -> None:
    """Write ``fields`` (all columns by default) as sorted TSV, overwriting any previous output.

    Sorting and formatting always run in parallel. With ``single_file``, one task then concatenates
    the sorted partitions without buffering them in memory. Otherwise each partition is written to
    its own file, and the file names follow the sort order.
    """
    lines = df.orderBy(*order_by).select(
        format_delimited(fields or df.columns).alias("line")
    )
    if single_file:
        lines = checkpoint(lines).coalesce(1)
    sink_overwrite(lines, path, "text")


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a TSV report, adding the 1-based line number as ``line_no``."""
    raw_values = F.split("line", "\t")
    fields = [
        F.get(raw_values, index).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(schema.fields)
    ]
    return scan_numbered_lines(spark, path).select(
        F.col("line_id").alias("line_no"), *fields
    )
