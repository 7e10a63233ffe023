"""Helpers for processing Arrow text batches in size-bounded slices within Spark tasks."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.columns import ColumnOrName

SLICE_BYTES = 1 << 19


def map_texts(
    texts: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a string or binary column cast to bytes, treating nulls as empty.

    ``func`` receives whole values in slices of about ``slice_bytes``, and each result is yielded
    immediately. Its memory use therefore depends on the longest value, not on Spark's batch size.
    """
    add_package_to_worker_path(SparkSession.active())

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in map(as_bytes, batches):
            for batch_slice in slice_by_weight(
                np.diff(flatten_bytes(values)[1]), slice_bytes
            ):
                # Arrow's pool otherwise retains freed memory, even from the worker's earlier tasks.
                pa.default_memory_pool().release_unused()
                yield func(values[batch_slice])

    return process_batches(texts)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's import root on the driver to the Python workers' ``PYTHONPATH``."""
    root = str(Path(__file__).parents[2])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def as_bytes(values: pa.Array) -> pa.Array:
    """Cast string or binary values to ``large_binary``, replacing nulls with empty bytes."""
    return values.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and their offsets: each value's start, then the total size."""
    values = as_bytes(values)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` without copying the bytes. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices that each total at most ``max_weight`` or contain a single item."""
    prefix_sums = np.concatenate([[0], np.cumsum(weights)])
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    sizes = stops - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - np.cumsum(sizes))[range_indices],
    )
