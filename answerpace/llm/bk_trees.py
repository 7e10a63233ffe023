"""Vectorised BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, in flat arrays.

A node's children are keyed by their Hamming distance to it, and a child's entire subtree lies at
that same distance. By the triangle inequality, a probe at distance d from a node can only have
matches in the subtrees keyed from d - radius to d + radius.

Each tree is stored in breadth-first order as two arrays: its ``nodes`` and the code of each node's
incoming edge. Codes are sorted within a tree, so the children in a distance range are contiguous.
"""

from collections.abc import Iterator

import numpy as np

from answerpace.llm.batches import expand_ranges, slice_by_weight

BITS = 64
# Edge code = parent's index in the tree * _EDGES_PER_NODE + distance. A root has code 0.
_EDGES_PER_NODE = BITS + 1
_VISITS_PER_BATCH = 1 << 20


def build_trees(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes and edge codes of one tree per ``offsets`` range of distinct values."""
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    parents = roots.copy()
    distances = np.zeros(len(values), np.int64)
    bfs_ranks = np.zeros(len(values), np.int64)
    bfs_ranks[offsets[:-1]] = np.arange(len(offsets) - 1)

    # Pending values descend one level per iteration; the first to reach a free edge is inserted.
    pending = np.flatnonzero(parents != np.arange(len(values)))
    while len(pending):
        distances[pending] = _hamming(values[pending], values[parents[pending]])
        edge_keys = bfs_ranks[parents[pending]] * _EDGES_PER_NODE + distances[pending]
        _, first_indices, edge_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        bfs_ranks[pending[first_indices]] = (
            len(values) - len(pending) + np.arange(len(first_indices))
        )
        children = pending[first_indices][edge_indices]
        is_pending = children != pending
        pending = pending[is_pending]
        parents[pending] = children[is_pending]

    order = np.lexsort((bfs_ranks, roots))
    index_in_tree = np.argsort(order) - roots
    return values[order], (index_in_tree[parents] * _EDGES_PER_NODE + distances)[order]


def search_trees(
    nodes: np.ndarray,
    edge_codes: np.ndarray,
    offsets: np.ndarray,
    probes: np.ndarray,
    tree_ids: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of probe-node pairs within ``radius``. Probe i searches ``tree_ids[i]``."""
    tree_sizes = np.diff(offsets)
    edge_codes = edge_codes + np.repeat(offsets[:-1], tree_sizes) * _EDGES_PER_NODE
    for batch in slice_by_weight(tree_sizes[tree_ids], _VISITS_PER_BATCH):
        probe_indices = np.arange(batch.start, batch.stop)
        node_indices = offsets[tree_ids[batch]]
        while len(probe_indices):
            distances = _hamming(probes[probe_indices], nodes[node_indices])
            is_match = distances <= radius
            yield probe_indices[is_match], node_indices[is_match]
            min_codes = node_indices * _EDGES_PER_NODE + np.maximum(
                distances - radius, 1
            )
            max_codes = node_indices * _EDGES_PER_NODE + np.minimum(
                distances + radius, BITS
            )
            range_indices, node_indices = expand_ranges(
                np.searchsorted(edge_codes, min_codes),
                np.searchsorted(edge_codes, max_codes, "right"),
            )
            probe_indices = probe_indices[range_indices]


def _hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
