"""Read and write file-based tables in data, staging and output directories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from answerpace.operators.lookups import PAGE_SKIPPING_OPTIONS
from answerpace.schemas import TABLES
from answerpace.workspace import path_exists, qualified_path

# Write options that enable the _SUCCESS marker checked by :func:`is_complete`.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's ``<name>.parquet`` file or directory in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables with :func:`read_table`."""
    return [read_table(spark, data_dir, name) for name in names]


def sink_overwrite(
    df: DataFrame, path: str, fmt: str = "parquet", **options: str
) -> None:
    """Write ``df`` to ``path``, overwriting any existing output."""
    df.write.mode("overwrite").format(fmt).options(**options).save(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a write to ``path`` using ``SUCCESS_MARKER_OPTIONS`` completed."""
    return path_exists(spark, f"{path}/_SUCCESS")


def sink_partitioned(df: DataFrame, path: str, column: str, **options: str) -> None:
    """Write Parquet partitioned by ``column``, overwriting all existing partitions at ``path``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.options(**options).partitionBy(column).parquet(path)


def stage_compressed(df: DataFrame, path: str) -> DataFrame:
    """Stage ``df`` as Snappy-compressed Parquet for downstream jobs and read it back."""
    sink_overwrite(df, path, "parquet", compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_path(path: str, split_name: str) -> str:
    """Return the partition directory of a split written by :func:`write_splits`."""
    return f"{path}/part={split_name}"


def write_splits(
    df: DataFrame,
    path: str,
    split_key: Column,
    split_names: Sequence[str],
    sort_by: Sequence[str] = (),
) -> list[DataFrame]:
    """Write ``df`` partitioned by ``split_key`` in one pass and read back each named split.

    Splits with no rows are written as empty tables. If ``sort_by`` is set, each file is sorted by
    those columns so that downstream filters on them can skip most non-matching rows.
    """
    spark = df.sparkSession
    labelled_df = df.withColumn("part", split_key)
    if sort_by:
        sorted_df = labelled_df.sortWithinPartitions("part", *sort_by)
        sink_partitioned(sorted_df, path, "part", **PAGE_SKIPPING_OPTIONS)
    else:
        sink_partitioned(labelled_df, path, "part")
    split_dirs = [split_path(path, name) for name in split_names]
    for split_dir in split_dirs:
        if not path_exists(spark, split_dir):
            df.limit(0).write.parquet(split_dir)
    return [spark.read.schema(df.schema).parquet(split_dir) for split_dir in split_dirs]


def validate_output_paths(
    spark: SparkSession, inputs: Sequence[str], outputs: Sequence[str]
) -> None:
    """Reject output paths that equal or contain an input, since overwriting would delete it."""
    for output in outputs:
        output_prefix = qualified_path(spark, output).rstrip("/") + "/"
        for source in inputs:
            if f"{qualified_path(spark, source)}/".startswith(output_prefix):
                raise ValueError(
                    f"The output {output} would replace the input {source}"
                )
