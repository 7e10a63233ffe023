"""Streaming sources that read landing directories or replay stored tables through them."""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from answerpace.schemas import TABLES
from answerpace.session import shuffle_partitions
from answerpace.sources.files import read_table
from answerpace.workspace import child_names, scratch_path

REPLAY_BATCHES = 3
_ROWS_PER_STATE_PARTITION = 2_000_000


class Replay(NamedTuple):
    """A stream that replays a stored table, and a state partition count suited to its size."""

    source: DataFrame
    state_partitions: int


def watch_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land at ``path``, with the schema of table ``name``."""
    return _stream_reader(spark, files_per_batch).schema(TABLES[name]).parquet(path)


def watch_dump(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the text files that land at ``path`` into a ``line`` column."""
    return _stream_reader(spark, files_per_batch).text(path).toDF("line")


def replay_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> Replay:
    """Stream all rows of a stored table in several batches, copying only ``columns`` if given."""
    table = read_table(spark, data_dir, name)
    projected = table.select(*columns or table.columns)
    return _build_replay(projected, "parquet", partial(watch_table, spark, name=name))


def replay_dump(spark: SparkSession, data_dir: str, name: str) -> Replay:
    """Stream all lines of a stored dump as text files, in several batches."""
    lines = read_table(spark, data_dir, name).select("line")
    return _build_replay(lines, "text", partial(watch_dump, spark))


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    rate_limits = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    # By default Spark skips new files whose modification time is more than a week old.
    return spark.readStream.options(maxFileAge="36500d", **rate_limits)


def _build_replay(
    df: DataFrame, file_format: str, read_stream: Callable[..., DataFrame]
) -> Replay:
    spark, row_count = df.sparkSession, df.count()
    path = scratch_path(spark, "landing")
    df.write.option("maxRecordsPerFile", math.ceil(row_count / REPLAY_BATCHES)).save(
        path, file_format
    )
    file_count = sum(name.startswith("part-") for name in child_names(spark, path))
    target_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_STATE_PARTITION
    )
    return Replay(
        source=read_stream(
            path, files_per_batch=math.ceil(file_count / REPLAY_BATCHES)
        ),
        state_partitions=min(target_partitions, shuffle_partitions(spark)),
    )
