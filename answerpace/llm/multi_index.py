"""An inverted multi-index for unit vectors (Babenko and Lempitsky, 2012).

Each vector is split into two subvectors with separate codebooks. A pair of codewords is a *cell*,
so two codebooks of size k form a k-by-k grid. The distance to a cell is the sum of the subvector
distances, which allows cells to be probed nearest first without scanning the whole grid.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

_MAX_CODEWORDS = 4096
_SAMPLES_PER_CODEWORD = 16
_KMEANS_PASSES = 8
_KMEANS_ROWS_PER_CODEWORD = 256
_TUNING_QUERIES = 1024
_HOLD_OUT_ONE_IN = 4
_VALUES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, the number of cells to probe per vector, and the recall measured in tuning."""

    codebooks: tuple[np.ndarray, np.ndarray]
    probes: int = 1
    recall: float = 0.0

    @property
    def side(self) -> int:
        """The number of codewords per codebook. Cell ``i * side + j`` pairs codewords i and j."""
        return len(self.codebooks[0])

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cells to probe for each vector, starting with its home (nearest) cell."""
        cell_batches = [
            np.column_stack(list(islice(self.traverse(batch), self.probes)))
            for batch in _split_into_batches(vectors, self.side)
        ]
        return np.concatenate(cell_batches)

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells by increasing distance, using the multi-sequence algorithm.

        With both codebooks sorted by distance, each grid row is traversed from left to right.
        The next cell is the nearest of the rows' first unvisited cells, and after t steps it must
        be in the first t + 1 rows.
        """
        subvectors = _split_subvectors(vectors, self.codebooks[0].shape[1])
        distances = [
            _distances(sub, codebook)
            for sub, codebook in zip(subvectors, self.codebooks)
        ]
        row_codes, column_codes = (
            np.argsort(dist, axis=1, kind="stable") for dist in distances
        )
        row_dists, column_dists = (np.sort(dist, axis=1) for dist in distances)
        column_dists = np.pad(column_dists, [(0, 0), (0, 1)], constant_values=np.inf)

        vec_idx = np.arange(len(vectors))
        next_columns = np.zeros(row_dists.shape, np.int64)
        frontier = row_dists + column_dists[:, :1]
        for step in range(self.side**2):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = next_columns[vec_idx, row]
            yield row_codes[vec_idx, row] * self.side + column_codes[vec_idx, column]
            next_columns[vec_idx, row] += 1
            frontier[vec_idx, row] = (
                row_dists[vec_idx, row] + column_dists[vec_idx, column + 1]
            )


def fit_multi_index(
    sample: np.ndarray, num_cells: float, threshold: float, target_recall: float
) -> MultiIndex:
    """Fit an index of about ``num_cells`` cells to a sample and tune its probe count.

    The probe count grows until it reaches ``target_recall`` on two sets of pairs: those found in
    the sample by brute force, and synthetic pairs whose cosine similarity is exactly ``threshold``.
    The latter are the hardest to find, and are available even if the sample has no duplicates.

    Tuning queries are held out from training. Training vectors bias the codewords towards
    themselves, so they need far fewer probes than the rest of the table.
    """
    rng = np.random.default_rng(0)
    sample = rng.permutation(sample)
    held_out, train = np.split(
        sample, [min(_TUNING_QUERIES, len(sample) // _HOLD_OUT_ONE_IN)]
    )
    side = min(
        math.ceil(math.sqrt(num_cells)),
        len(train) // _SAMPLES_PER_CODEWORD,
        _MAX_CODEWORDS,
    )
    subvectors = _split_subvectors(train, math.ceil(sample.shape[1] / 2))
    index = MultiIndex(tuple(_kmeans(sub, max(side, 1), rng) for sub in subvectors))
    if index.side == 1:
        return replace(index, recall=1.0)

    # For small samples, each held-out vector is repeated and rotated in several directions.
    queries = np.resize(held_out, (_TUNING_QUERIES, sample.shape[1]))
    synthetic_pairs = queries, _rotate_queries(queries, sample, threshold, rng)
    tuning_results = [
        _probes_needed(index, *pairs, target_recall)
        for pairs in (
            synthetic_pairs,
            _least_similar_matches(held_out, sample, threshold),
        )
        if len(pairs[0])
    ]
    probes, recall = max(tuning_results)
    return replace(index, probes=probes, recall=recall)


def _probes_needed(
    index: MultiIndex, left: np.ndarray, right: np.ndarray, target_recall: float
) -> tuple[int, float]:
    """Return the required probes and their recall. As in search, only the lower cell queries."""
    home_cells = np.array([next(index.traverse(vectors)) for vectors in (left, right)])
    queries = np.where((home_cells[0] <= home_cells[1])[:, None], left, right)
    target_cells = home_cells.max(axis=0)
    is_found = np.zeros(len(left), bool)
    for probes, cells in enumerate(index.traverse(queries), 1):
        is_found |= cells == target_cells
        if is_found.mean() >= target_recall:
            break
    return probes, float(is_found.mean())


def _least_similar_matches(
    queries: np.ndarray, sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each of ``queries``, a prefix of ``sample``, with its least similar match, if any."""
    farthest = []
    for batch in _split_into_batches(queries, len(sample)):
        cosines = batch @ sample.T
        farthest.append(np.where(cosines >= threshold, cosines, np.inf).argmin(axis=1))
    match_indices = np.concatenate(farthest)
    meets_threshold = (queries * sample[match_indices]).sum(axis=1) >= threshold
    has_match = meets_threshold & (match_indices != np.arange(len(queries)))
    return queries[has_match], sample[match_indices[has_match]]


def _rotate_queries(
    queries: np.ndarray, sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each query by ``arccos(cosine)`` in a random direction in which the sample varies."""
    left, right = rng.choice(sample, (2, len(queries)))
    directions = left - right + rng.normal(scale=1e-3, size=queries.shape)
    directions -= (directions * queries).sum(axis=1, keepdims=True) * queries
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-12)
    return cosine * queries + math.sqrt(1 - cosine**2) * directions


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    points = points[: k * _KMEANS_ROWS_PER_CODEWORD]
    centroids = rng.choice(points, k, replace=False)
    for _ in range(_KMEANS_PASSES):
        labels = np.concatenate(
            [
                _distances(batch, centroids).argmin(axis=1)
                for batch in _split_into_batches(points, k)
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=k)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _split_subvectors(vectors: np.ndarray, subvector_dim: int) -> list[np.ndarray]:
    """Truncate or zero-pad vectors to ``2 * subvector_dim``, then split them in half."""
    padded = np.zeros((len(vectors), 2 * subvector_dim))
    padded[:, : vectors.shape[1]] = vectors[:, : 2 * subvector_dim]
    return np.hsplit(padded, 2)


def _split_into_batches(rows: np.ndarray, values_per_row: int) -> list[np.ndarray]:
    batch_size = max(1, _VALUES_PER_BATCH // values_per_row)
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]
