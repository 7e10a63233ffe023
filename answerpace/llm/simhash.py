"""Near-duplicate text detection using SimHash (Charikar, 2002) and sharded BK-trees.

Similar texts have fingerprints with a small Hamming distance. Fingerprints are deduplicated, then
bucketed by blocks of bits so that any two within the search radius share a bucket (Manku, Jain
and Das Sarma, 2007). Each bucket is split into bounded-size shards, with one BK-tree per shard.
A bucket's trees are broadcast to all of its shards; the tree of a single-shard bucket is searched
locally. The resulting connected components are exact.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from answerpace.functions.columns import ColumnOrName
from answerpace.graph.components import component_labels
from answerpace.llm.batches import (
    add_package_to_worker_path,
    map_texts,
    slice_by_weight,
)
from answerpace.llm.bk_trees import BITS, build_trees, search_trees
from answerpace.llm.clusters import DisjointSets, with_component_id
from answerpace.llm.tables import unwrap_rows, wrap_rows
from answerpace.operators.joins import join_skewed
from answerpace.operators.ordering import first_per_group
from answerpace.session import shuffle_partitions
from answerpace.workspace import materialize, release

HASH_SEED = 42
SHARD_SIZE = 512
# Caps broadcast trees at 24 MB (12 bytes per node). Above this limit, trees are shuffled instead.
MAX_BROADCAST_NODES = 2_000_000

_MAX_KEY_BLOCKS = 4
_ROUND_GROWTH_FACTOR = 4
_MAX_NODES_PER_BATCH = 1 << 18


def simhash(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle. Null texts and texts without words hash to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(text_bytes, shingle_words) for text_bytes in texts.to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return map_texts(text, compute_fingerprints, "long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are connected. The component id is the
    minimum id in the connected component, and is null only if all its ids are null. Texts without
    words are matched like any others. Duplicate rows are preserved.
    """
    rows = docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    return fingerprint_components(
        materialize(rows, "fingerprints"), "doc_id", max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`near_duplicates` component, keeping all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by hash.
    """
    keys = {
        "anonymous": F.isnull("doc_id"),
        "doc_id": F.coalesce("doc_id", F.lit(0)),
        "text_hash": F.xxhash64("text"),
    }
    rank = F.struct(*[column.alias(name) for name, column in keys.items()])
    rows = docs.select(
        rank.alias("rank"), simhash("text", shingle_words).alias("fingerprint")
    )
    nodes = _assign_components(rows, "rank", max_distance, SHARD_SIZE)
    canonical_keys = nodes.filter(F.col("least_id") == F.col("component_id")).select(
        "least_id.*"
    )
    # Deduplication and the join use the same keys, so the texts are shuffled only once.
    deduplicated = first_per_group(wrap_rows(docs, **keys), list(keys), ["doc_id"], 1)
    return unwrap_rows(deduplicated.join(canonical_keys, list(keys), "left_semi"))


def fingerprint_components(
    rows: DataFrame, id_column: str, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Add ``component_id``, the minimum id in the connected component of each ``fingerprint``."""
    nodes = _assign_components(rows, id_column, max_distance, shard_size)
    components = nodes.select(F.col("node").alias("fingerprint"), "component_id")
    return join_skewed(rows, components, ["fingerprint"])


def bucket_masks(
    num_fingerprints: int, max_distance: int, shard_size: int
) -> list[int]:
    """Return signed bit masks such that fingerprints within the distance match under at least one.

    With the bits split into ``max_distance + k`` blocks, at least k blocks must match. A larger k
    needs more masks but gives smaller buckets; k is increased until a typical bucket fits a shard.
    """
    for num_key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        num_blocks = max_distance + num_key_blocks
        if num_fingerprints >> (BITS * num_key_blocks // num_blocks) <= shard_size // 2:
            break
    bit_values = [1 << bit for bit in range(BITS - 1)] + [-(1 << (BITS - 1))]
    block_masks = [sum(bit_values[block::num_blocks]) for block in range(num_blocks)]
    return [sum(key_masks) for key_masks in combinations(block_masks, num_key_blocks)]


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*[words[i:] for i in range(min(shingle_words, len(words)))])
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _assign_components(
    rows: DataFrame, id_column: str, radius: int, shard_size: int
) -> DataFrame:
    """Return each distinct fingerprint as a ``node`` with its ``least_id`` and ``component_id``."""
    if not 0 <= radius < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1} bits")
    add_package_to_worker_path(rows.sparkSession)
    nodes = rows.groupBy(F.col("fingerprint").alias("node")).agg(
        F.min(id_column).alias("least_id")
    )
    nodes = materialize(nodes, "nodes")
    edges = _build_edges(
        nodes, bucket_masks(nodes.count(), radius, shard_size), radius, shard_size
    )
    return with_component_id(nodes, edges)


def _build_edges(
    nodes: DataFrame, masks: list[int], radius: int, shard_size: int
) -> DataFrame:
    """Build a sparse edge list with the same connectivity as all pairs within ``radius``."""
    buckets = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in masks
    ]
    entries = nodes.select("node", F.explode(F.array(*buckets)).alias("bucket"))
    num_shards = F.ceil(F.count("*") / shard_size).cast("int").alias("shards")
    large_buckets = materialize(
        entries.groupBy("bucket").agg(num_shards).filter("shards > 1"), "crowded"
    )

    small_bucket_entries = join_skewed(
        entries, large_buckets, ["bucket"], "left_anti"
    ).withColumn("shard", F.lit(0))
    trees = _build_trees(
        _group_into_shards(small_bucket_entries).filter(F.size("nodes") > 1)
    )
    edges = materialize(
        _search_edges(trees.withColumn("probes", F.col("nodes")), radius), "edges"
    )
    if large_buckets.isEmpty():
        return edges
    shard = F.pmod(F.hash("node"), F.col("shards"))
    large_bucket_entries = join_skewed(entries, large_buckets, ["bucket"]).withColumn(
        "shard", shard
    )
    return _add_large_bucket_edges(
        edges, materialize(large_bucket_entries, "members"), radius
    )


def _add_large_bucket_edges(
    edges: DataFrame, entries: DataFrame, radius: int
) -> DataFrame:
    """Add edges for multi-shard buckets, searching their trees in progressively larger rounds.

    A large bucket is usually dominated by one component of near-duplicates that connects early.
    More edges within it would be redundant, so only nodes still outside it probe the next round.
    """
    trees = materialize(_build_trees(_group_into_shards(entries)), "trees")
    max_shards = entries.agg(F.max("shards")).first()[0]
    probes = entries
    representatives = None
    shard_range = range(_ROUND_GROWTH_FACTOR)
    while True:
        new_edges = _search_edges(_wave_searches(probes, trees, shard_range), radius)
        previous_edges = edges
        edges = materialize(edges.union(new_edges), "edges")
        release(previous_edges)
        if shard_range.stop >= max_shards:
            return edges
        shard_range = range(shard_range.stop, shard_range.stop * _ROUND_GROWTH_FACTOR)

        pending = entries.filter(F.col("shards") > shard_range.start)
        labelled = pending.join(component_labels(edges), "node", "left")
        labelled = materialize(
            labelled.withColumn("label", F.coalesce("label", "node")), "groups"
        )
        # Fix one representative per bucket so that every round skips the same component.
        if representatives is None:
            representatives = _largest_group_representatives(labelled)
        dominant_labels = labelled.join(representatives, ["bucket", "node"]).select(
            "bucket", "label"
        )
        probes = join_skewed(
            labelled, dominant_labels, ["bucket", "label"], "left_anti"
        )


def _largest_group_representatives(labelled: DataFrame) -> DataFrame:
    groups = labelled.groupBy("bucket", "label").agg(
        F.struct(F.count("*"), F.min("node").alias("node")).alias("group")
    )
    return groups.groupBy("bucket").agg(F.max("group")["node"].alias("node"))


def _wave_searches(
    probes: DataFrame, trees: DataFrame, shard_range: range
) -> DataFrame:
    """Join each shard's ``probes`` to the trees of its bucket that fall in ``shard_range``."""
    trees = trees.filter(
        F.col("shard").between(shard_range.start, shard_range.stop - 1)
    )
    if (trees.agg(F.sum(F.size("nodes"))).first()[0] or 0) <= MAX_BROADCAST_NODES:
        trees = F.broadcast(trees)
    shard_ids = F.sequence(
        F.lit(shard_range.start), F.least("shards", F.lit(shard_range.stop)) - 1
    )
    replicated_probes = (
        _group_into_shards(probes, "shards")
        .select(
            "bucket",
            F.explode(shard_ids).alias("shard"),
            F.col("nodes").alias("probes"),
        )
        .repartition(
            shuffle_partitions(trees.sparkSession), "shard", F.array_min("probes")
        )
    )
    return join_skewed(replicated_probes, trees, ["bucket", "shard"])


def _group_into_shards(entries: DataFrame, *extra_keys: str) -> DataFrame:
    return entries.groupBy("bucket", "shard", *extra_keys).agg(
        F.collect_list("node").alias("nodes")
    )


def _build_trees(shards: DataFrame) -> DataFrame:
    return shards.mapInArrow(
        _build_tree_batches,
        "bucket long, shard int, nodes array<long>, codes array<int>",
    )


def _search_edges(searches: DataFrame, radius: int) -> DataFrame:
    """Search the trees and return spanning edges, which depend on the row order within a task.

    Materialize the result before any shuffle, or a task retry could mix output from two attempts.
    """
    return searches.mapInArrow(
        partial(_spanning_edges, radius=radius), "one long, other long"
    )


def _build_tree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        values, offsets = _flatten(batch["nodes"])
        nodes, codes = build_trees(values, offsets)
        yield (
            batch.select(["bucket", "shard"])
            .append_column("nodes", pa.ListArray.from_arrays(offsets, nodes))
            .append_column(
                "codes", pa.ListArray.from_arrays(offsets, codes.astype(np.int32))
            )
        )


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        nodes, offsets = _flatten(batch["nodes"])
        codes, _ = _flatten(batch["codes"])
        probes, probe_offsets = _flatten(batch["probes"])
        tree_indices = np.repeat(np.arange(len(batch)), np.diff(probe_offsets))

        vertices, vertex_indices = np.unique(
            np.concatenate([nodes, probes]), return_inverse=True
        )
        disjoint_sets = DisjointSets(len(vertices))
        for probe_idx, node_idx in search_trees(
            nodes, codes, offsets, probes, tree_indices, radius
        ):
            disjoint_sets.union(
                vertex_indices[node_idx], vertex_indices[len(nodes) + probe_idx]
            )
        roots = vertices[disjoint_sets.roots]
        yield pa.record_batch(
            {"one": roots[roots != vertices], "other": vertices[roots != vertices]}
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_weight(
            batch["nodes"].value_lengths().to_numpy(), _MAX_NODES_PER_BATCH
        ):
            yield batch[row_slice]


def _flatten(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return list_array.flatten().to_numpy(), offsets - offsets[0]
