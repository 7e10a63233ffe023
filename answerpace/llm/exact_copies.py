"""Exact deduplication by deterministic labelling (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and sorting assigns equal blocks the same integer label
(the ``name`` column). Adjacent labels are paired and relabelled in the same way until each text has
a single label. Equality is always decided by comparing contents, so two texts get the same identity
if and only if they are equal; hashes are used only for partitioning. The text is shuffled once, in
rows of at most one block, and all later stages operate on integers.
"""

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from answerpace.llm.batches import as_bytes, add_package_to_worker_path
from answerpace.operators.joins import join_skewed
from answerpace.session import shuffle_partitions
from answerpace.workspace import materialize

_MAX_LEVELS = 32
_BLOCK_IDS_PER_TASK = 1 << 40
_BUCKETS_PER_PARTITION = 32

# A row is identified by the id of its first block, which also carries its doc_id and digest.
_BLOCKS = pa.schema(
    {
        "row": pa.int64(),
        "position": pa.int32(),
        "blocks": pa.int32(),
        "witness": pa.int64(),
        "block": pa.binary(),
        "doc_id": pa.int64(),
        "sha256": pa.binary(),
    }
)


def exact_duplicates(
    docs: DataFrame, fold_case: bool = True, block_bytes: int = 1024
) -> DataFrame:
    """Group identical texts and mark the row with the largest ``doc_id`` in each group as kept.

    Returns the columns of :func:`text_identities` for every row, plus ``keep_id``, ``group_size``
    and ``kept``. Exactly one row per group is kept, even if the input has duplicate rows. Null ids
    sort lowest.
    """
    identities = text_identities(docs, fold_case, block_bytes)
    groups = identities.groupBy("identity").agg(
        F.max(F.struct("doc_id", "row")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    return join_skewed(identities, groups, ["identity"]).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        "text_sha256",
        "identity",
        "row",
    )


def text_identities(
    docs: DataFrame, fold_case: bool = True, block_bytes: int = 1024
) -> DataFrame:
    """Return each row's ``doc_id``, a unique ``row`` id and the integer ``identity`` of its text.

    Null text is treated as empty, and ``fold_case`` lowercases ASCII letters only. Identities are
    comparable only within one call. To match across corpora, use ``text_sha256``, the digest of
    the normalized text.
    """
    if block_bytes < 1:
        raise ValueError("A block needs at least one byte")
    num_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    blocks = _sorted_blocks(docs, fold_case, block_bytes, num_buckets)
    max_blocks = blocks.agg(F.max("blocks")).first()[0] or 1

    levels = [_resolve_block_labels(blocks)]
    for level in range((max_blocks - 1).bit_length()):
        unfinished = levels[-1].where(F.col("blocks") > 1 << level)
        levels.append(
            materialize(_merge_adjacent_labels(unfinished, num_buckets), "names")
        )
    finished = [
        labels.where(F.col("blocks") <= 1 << level).select(
            "row", (F.col("name") * _MAX_LEVELS + level).alias("identity")
        )
        for level, labels in enumerate(levels)
    ]
    doc_metadata = blocks.where(F.col("position") == 0).select(
        "row", "doc_id", F.lower(F.hex("sha256")).alias("text_sha256")
    )
    return doc_metadata.join(reduce(DataFrame.union, finished), "row")


def _sorted_blocks(
    docs: DataFrame, fold_case: bool, block_bytes: int, num_buckets: int
) -> DataFrame:
    """Return all blocks without their bytes, each with a label or a reference to a labelled one."""
    add_package_to_worker_path(docs.sparkSession)
    split_texts = partial(
        _split_into_blocks, fold_case=fold_case, block_bytes=block_bytes
    )
    blocks = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        # Sort so that block ids are deterministic across task retries.
        .sortWithinPartitions("doc_id", "text").mapInArrow(
            split_texts, from_arrow_schema(_BLOCKS)
        )
    )
    label = _dense_rank_label(F.xxhash64("block", "witness"), ["block"], num_buckets)
    labelled = blocks.withColumn("name", F.when(F.isnull("witness"), label))
    return materialize(labelled.drop("block"), "blocks")


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], fold_case: bool, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into blocks, deduplicating block contents within each batch before the shuffle.

    Only the first occurrence keeps its bytes. Duplicates store its block id in ``witness``.
    """
    block_id = TaskContext.get().partitionId() * _BLOCK_IDS_PER_TASK
    for batch in batches:
        first_id_by_block, rows = {}, []
        for doc_id, value in zip(batch["doc_id"].to_pylist(), as_bytes(batch["text"])):
            text = value.as_py().lower() if fold_case else value.as_py()
            starts = range(0, max(len(text), 1), block_bytes)
            row_id = block_id
            metadata = (doc_id, hashlib.sha256(text).digest())
            for position, start in enumerate(starts):
                block = text[start : start + block_bytes]
                first_id = first_id_by_block.setdefault(block, block_id)
                content = (None, block) if first_id == block_id else (first_id, None)
                rows.append((row_id, position, len(starts), *content, *metadata))
                block_id, metadata = block_id + 1, (None, None)
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_BLOCKS)


def _resolve_block_labels(blocks: DataFrame) -> DataFrame:
    columns = ["row", "position", "blocks", "name"]
    labelled = blocks.where(F.isnull("witness"))
    label_lookup = labelled.select(
        (F.col("row") + F.col("position")).alias("witness"), "name"
    )
    duplicates = blocks.drop("name").join(label_lookup, "witness")
    return labelled.select(columns).union(duplicates.select(columns))


def _merge_adjacent_labels(labels: DataFrame, num_buckets: int) -> DataFrame:
    """Replace each pair of adjacent labels with one label, padding an odd count with null."""
    is_left = F.col("position") % 2 == 0
    pairs = labels.groupBy(
        "row", F.shiftright("position", 1).alias("position"), "blocks"
    ).agg(
        F.max(F.when(is_left, F.col("name"))).alias("left"),
        F.max(F.when(~is_left, F.col("name"))).alias("right"),
    )
    join_keys = ["left", "right"]
    label = _dense_rank_label(F.xxhash64(*join_keys), join_keys, num_buckets)
    label_lookup = pairs.select(join_keys).distinct().withColumn("name", label)
    return join_skewed(pairs, label_lookup, join_keys).drop(*join_keys)


def _dense_rank_label(
    bucket_hash: Column, order_cols: list[str], num_buckets: int
) -> Column:
    """Build an integer label from a value's hash bucket and its dense rank in that bucket."""
    bucket = F.pmod(bucket_hash, F.lit(num_buckets))
    rank = F.dense_rank().over(Window.partitionBy(bucket).orderBy(*order_cols))
    return rank.cast("long") * num_buckets + bucket
