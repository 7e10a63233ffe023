"""Read text files as DataFrames with one row per line."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerpace.session import shuffle_partitions
from answerpace.workspace import materialize

_UNSPLITTABLE_PATTERN = r"\.(deflate|gz|lz4|snappy|zst)$"


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory in parallel splits into a ``line`` column.

    Each non-splittable compressed file is read by a single task. Only the lines from those files
    are repartitioned, so that the much slower parsing step still runs in parallel.
    """
    lines = spark.read.text(path)
    if any(re.search(_UNSPLITTABLE_PATTERN, name) for name in lines.inputFiles()):
        is_unsplittable = F.col("_metadata.file_name").rlike(_UNSPLITTABLE_PATTERN)
        repartitioned = (
            lines.filter(is_unsplittable)
            .select("value")
            .repartition(shuffle_partitions(spark))
        )
        lines = lines.filter(~is_unsplittable).select("value").union(repartitioned)
    return lines.toDF("line")


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text as ``line_id, line``, numbering lines from 1 across files in file name order.

    Lines are numbered within each split and offset by the row counts of the preceding splits, so a
    large file is still read in parallel. The lines are materialized between these steps because
    Spark may split the files differently on a second scan.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
    )
    lines = materialize(lines, "lines")
    splits = lines.groupBy("split").agg(
        F.count("*").alias("size"), F.max("position").alias("last")
    )
    # This unpartitioned window has one row per split: under a million rows even for 100 TB of text.
    offset = F.sum("size").over(Window.orderBy("split")) - F.col("last")
    offsets = materialize(splits.select("split", offset.alias("shift")), "splits")
    line_id = (F.col("position") + F.col("shift")).alias("line_id")
    return lines.join(offsets, "split").select(line_id, "line")
