"""Detect near-duplicate vectors by cosine similarity using an inverted multi-index.

Identical vectors are deduplicated first. Each distinct vector is indexed in its nearest cell (as a
``resident``) and queries nearby cells (as a ``visitor``). Neighbouring cells form a *tile*, so a
vector is shuffled once per tile instead of once per cell, and skewed tiles are split into blocks of
bounded size. Each task compares a cell's indexed vectors with its query vectors and emits only link
counts and a spanning forest, never the full set of pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.llm.batches import add_package_to_worker_path, slice_by_weight
from answerpace.llm.clusters import DisjointSets, with_component_id
from answerpace.llm.multi_index import MultiIndex, fit_multi_index
from answerpace.llm.tables import bounded_sample
from answerpace.operators.joins import join_skewed
from answerpace.workspace import materialize

_QUERIES_PER_INDEXED_VECTOR = 8
_COSINES_PER_BATCH = 1 << 20
_ROUNDING_TOLERANCE = 1e-9


def similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    target_recall: float = 0.97,
    sample_size: int = 32_768,
    cell_size: int = 64,
    block_size: int = 4096,
) -> DataFrame:
    """Link and cluster rows whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether the two ids
    are equal). Every link is verified in double precision. Recall is about ``target_recall`` for
    pairs exactly at the threshold, and higher for more similar pairs.

    The index is fitted on at most ``sample_size`` vectors and targets ``cell_size`` vectors per
    cell. A task holds up to about ``block_size`` indexed vectors and eight times as many queries.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Neither are vectors of different dimensions. Duplicate rows link to each other. A component id
    is null only if every id in the component is null.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    add_package_to_worker_path(vectors.sparkSession)
    is_valid = _is_valid_vector(F.col("embedding"))
    digest = _vector_digest(F.col("embedding"))
    nodes = materialize(
        vectors.filter(is_valid)
        .groupBy(digest.alias("digest"), "embedding")
        .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    num_nodes = nodes.count()
    sample = _sample_unit_vectors(nodes, sample_size)
    index = fit_multi_index(sample, num_nodes / cell_size, threshold, target_recall)
    blocks = _assign_block_pairs(
        nodes, index, _cells_per_tile(index, num_nodes, block_size), block_size
    )
    verified = blocks.groupBy(
        "width", "tile", "resident_block", "visitor_block"
    ).applyInArrow(
        lambda block: _verify(block, threshold), "node long, root long, links long"
    )
    verified = materialize(verified, "links")

    edges = verified.filter(F.col("node") != F.col("root")).select("node", "root")
    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    results = with_component_id(nodes, edges).join(link_counts, "node", "left")
    component_id = F.coalesce("component_id", "vec_id")
    row_digests = vectors.select("vec_id", F.when(is_valid, digest).alias("digest"))
    return join_skewed(row_digests, results, ["digest"], "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return is_finite & F.exists(vector, lambda x: x != 0)


def _vector_digest(vector: Column) -> Column:
    """Hash a vector to a 128-bit join key, so results can be joined back without shuffling it."""
    return F.struct(
        *[F.xxhash64(F.lit(half), vector).alias(half) for half in ("high", "low")]
    )


def _sample_unit_vectors(nodes: DataFrame, size: int) -> np.ndarray:
    """Sample unit vectors of the most common dimension, or return a placeholder for empty input."""
    sample = bounded_sample(nodes.select("embedding"), "embedding", size).toArrow()
    matrices = [matrix for _, matrix in _matrices_by_dimension(sample["embedding"])]
    return _l2_normalize(max(matrices, key=len, default=np.ones((1, 1))))


def _cells_per_tile(index: MultiIndex, num_nodes: int, block_size: int) -> int:
    """Return how many consecutive cells fill half a block, in whole grid rows where possible."""
    num_cells = max(1, block_size * index.side**2 // (2 * max(num_nodes, 1)))
    return num_cells - num_cells % index.side or num_cells


def _assign_block_pairs(
    nodes: DataFrame, index: MultiIndex, tile_size: int, block_size: int
) -> DataFrame:
    """Replicate each vector to every (indexed block, query block) pair it belongs to.

    One row covers both roles: ``resides`` marks an indexed vector, and ``cells`` lists the cells
    it probes as a query, if any.
    """
    entries = _tile_entries(nodes, index, tile_size)
    sizes = entries.groupBy("width", "tile").agg(
        F.ceil(F.count_if("at_home") / block_size).alias("resident_blocks"),
        F.ceil(F.count("*") / block_size / _QUERIES_PER_INDEXED_VECTOR).alias(
            "visitor_blocks"
        ),
    )
    skewed_tiles = materialize(
        sizes.filter(F.greatest("resident_blocks", "visitor_blocks") > 1), "sizes"
    )

    indexed_blocks, own_indexed_block = _block_numbers("resident_blocks")
    query_blocks, own_query_block = _block_numbers("visitor_blocks")
    paired_query_blocks = F.when(F.col("resides"), query_blocks).otherwise(
        F.array(own_query_block)
    )
    return (
        join_skewed(entries, skewed_tiles, ["width", "tile"], "left")
        .withColumn("resident_block", F.explode(indexed_blocks))
        .withColumn(
            "resides", F.col("at_home") & (F.col("resident_block") == own_indexed_block)
        )
        .withColumn("visitor_block", F.explode(paired_query_blocks))
        .withColumn(
            "cells", F.when(F.col("visitor_block") == own_query_block, F.col("cells"))
        )
        .drop("resident_blocks", "visitor_blocks", "at_home")
    )


def _tile_entries(nodes: DataFrame, index: MultiIndex, tile_size: int) -> DataFrame:
    """Return one row per vector and probed tile, home tile first, with the probed ``cells``."""
    probed_cells = _probed_cells(nodes, index).alias("cells")
    assignments = materialize(
        nodes.select("node", "copies", "embedding", probed_cells), "cells"
    )
    tiles = F.array_distinct(
        F.transform("cells", lambda cell: F.floor(cell / tile_size))
    )
    cells_in_tile = F.filter(
        "cells", lambda cell: F.floor(cell / tile_size) == F.col("tile")
    )
    return assignments.select("*", F.posexplode(tiles).alias("stay", "tile")).select(
        "node",
        "copies",
        "embedding",
        "tile",
        F.size("embedding").alias("width"),
        (F.col("stay") == 0).alias("at_home"),
        F.get("cells", 0).alias("home"),
        cells_in_tile.alias("cells"),
    )


def _block_numbers(count_col: str) -> tuple[Column, Column]:
    """Return all block numbers for one side of a tile, and the block a vector hashes to."""
    num_blocks = F.greatest(count_col, F.lit(1))
    return F.sequence(F.lit(0), num_blocks - 1), F.pmod(F.xxhash64("node"), num_blocks)


def _probed_cells(nodes: DataFrame, index: MultiIndex) -> Column:
    """Return a vector's home cell, followed by the nearest cells with a higher id.

    A cross-cell pair is probed only from the lower cell, so no link is counted twice.
    """
    broadcast_index = nodes.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("array<int>")
    def find_probed_cells(embeddings: pa.Array) -> pa.Array:
        cells = np.empty((len(embeddings), broadcast_index.value.probes), np.int32)
        for rows, matrix in _matrices_by_dimension(pa.chunked_array([embeddings])):
            cells[rows] = broadcast_index.value.nearest_cells(_l2_normalize(matrix))
        is_probed = cells >= cells[:, :1]
        return pa.ListArray.from_arrays(
            np.cumsum([0, *is_probed.sum(axis=1)]), cells[is_probed]
        )

    return find_probed_cells("embedding")


def _verify(block: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and local component root of each linked vector in a block."""
    linker = _SimilarityLinker(block, threshold)
    cells = block["cells"].combine_chunks()
    queries = _rows_by_cell(
        cells.value_parent_indices().to_numpy(), cells.flatten().to_numpy()
    )
    all_indexed = np.flatnonzero(block["resides"].to_numpy())
    for cell, indexed in _rows_by_cell(
        all_indexed, block["home"].to_numpy()[all_indexed]
    ).items():
        if cell in queries:
            linker.meet(queries[cell], indexed)
    return linker.result()


def _rows_by_cell(rows: np.ndarray, cells: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells)
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(zip(unique_cells.tolist(), np.split(rows[order], starts[1:])))


class _SimilarityLinker:
    """Counts links between the rows of a block and merges linked rows into components.

    Two vectors in the same cell query each other, so their link is counted only from the lower
    node id.
    """

    def __init__(self, block: pa.Table, threshold: float):
        ((_, self._matrix),) = _matrices_by_dimension(block["embedding"])
        self._norms = np.linalg.norm(self._matrix, axis=1)
        self._threshold = threshold
        self._nodes = block["node"].to_numpy()
        self._homes = block["home"].to_numpy()
        self._copies = block["copies"].to_numpy()
        self._links = np.zeros(len(block), np.int64)
        self._sets = DisjointSets(len(block))

    def meet(self, queries: np.ndarray, indexed: np.ndarray) -> None:
        """Link one cell's query vectors to the indexed vectors that meet the threshold.

        Vectors within half the threshold angle of the indexed vectors' centroid are within the
        full angle of each other, so dense clusters of near-duplicates need no pairwise comparison.
        """
        centroid = (self._matrix[indexed] / self._norms[indexed, None]).sum(axis=0)
        bound = (
            math.sqrt((1 + self._threshold) / 2) + _ROUNDING_TOLERANCE
        ) * np.linalg.norm(centroid)
        query_is_near, indexed_is_near = (
            self._matrix[rows] @ centroid > bound * self._norms[rows]
            for rows in (queries, indexed)
        )
        self._compare(queries[~query_is_near], indexed)
        self._compare(queries[query_is_near], indexed[~indexed_is_near])
        self._link_all(queries[query_is_near], indexed[indexed_is_near])

    def result(self) -> pa.Table:
        """Return ``node, root, links`` for rows with at least one link."""
        columns = {
            "node": self._nodes,
            "root": self._nodes[self._sets.roots],
            "links": self._links,
        }
        return pa.table(columns).filter(self._links > 0)

    def _compare(self, queries: np.ndarray, indexed: np.ndarray) -> None:
        for batch in slice_by_weight(
            np.full(len(queries), len(indexed)), _COSINES_PER_BATCH
        ):
            cosines = self._matrix[queries[batch]] @ self._matrix[indexed].T
            cosines /= np.outer(self._norms[queries[batch]], self._norms[indexed])
            rows, columns = np.nonzero(cosines >= self._threshold)
            src, dst = queries[batch][rows], indexed[columns]
            is_counted = self._turns(src, dst) < self._nodes[dst]
            src, dst = src[is_counted], dst[is_counted]
            np.add.at(self._links, src, self._copies[dst])
            np.add.at(self._links, dst, self._copies[src])
            self._sets.union(src, dst)

    def _link_all(self, queries: np.ndarray, indexed: np.ndarray) -> None:
        if not len(queries) or not len(indexed):
            return
        sort_keys = np.concatenate(
            [self._nodes[indexed], self._turns(queries, indexed[0])]
        )
        order = np.argsort(sort_keys, kind="stable")
        rows = np.concatenate([indexed, queries])[order]
        is_indexed = order < len(indexed)
        queries_before = np.cumsum(self._copies[rows] * ~is_indexed)
        indexed_after = np.cumsum((self._copies[rows] * is_indexed)[::-1])[::-1]
        np.add.at(
            self._links, rows, np.where(is_indexed, queries_before, indexed_after)
        )
        self._sets.union(rows, np.full(len(rows), rows[0]))

    def _turns(self, queries: np.ndarray, indexed: np.ndarray) -> np.ndarray:
        """Return the node id above which each query's links count, or -1 for cross-cell pairs."""
        return np.where(
            self._homes[queries] == self._homes[indexed], self._nodes[queries], -1
        )


def _matrices_by_dimension(
    embeddings: pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and float64 matrix.

    Each vector is scaled by a power of two, which preserves cosines and avoids overflow in squares.
    """
    vectors = embeddings.combine_chunks()
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = vectors.take(rows).flatten().to_numpy().astype(float).reshape(-1, dim)
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
