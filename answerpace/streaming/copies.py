"""Map-side deduplication to reduce hot-key skew ahead of stateful streaming operators.

Without a watermark, a stream cannot be aggregated before deduplication, and its skewed partitions
are never split, so every row of a hot key would be shuffled to one task. Grouping within each input
task reduces those rows without requiring state.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerpace.session import shuffle_partitions

# Maximum number of Arrow batches (a million rows by default) buffered and deduplicated at once.
_MAX_BATCHES_PER_CHUNK = 100
_COPIES_PER_BLOCK = 100_000


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Keep one row per key (all columns by default), no matter how late duplicates arrive."""

    def deduplicate_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _MAX_BATCHES_PER_CHUNK):
            table = pa.Table.from_batches(chunk)
            groups = table.group_by(table.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    locally_deduplicated = stream.mapInArrow(deduplicate_chunks, stream.schema)
    return locally_deduplicated.dropDuplicates(list(keys or stream.columns))


def explode_copies(df: DataFrame, name: str) -> DataFrame:
    """Replicate each row by the count in column ``name``, spreading large counts across tasks."""
    copy_count = F.col(name)
    block_size = F.lit(_COPIES_PER_BLOCK)
    copies_in_block = F.least(copy_count - F.col("_listed"), block_size)
    return (
        df.withColumn(
            "_listed", F.explode(F.sequence(F.lit(0), copy_count - 1, block_size))
        )
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, "_listed")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), copies_in_block)))
        .drop(name, "_listed", "_copy")
    )
