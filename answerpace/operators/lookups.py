"""Key lookups and anti-joins on a large table, at a cost that scales with the batch size."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.operators.joins import join_skewed

# Write small pages so that a range filter on sorted Parquet files skips most non-matching rows.
PAGE_SKIPPING_OPTIONS = {"parquet.page.row.count.limit": "2048"}

_BAND_BITS = 10
_MAX_BANDS = 20_000
_MAX_RANGES = 64

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_SIEVE_WORDS = 1 << 22
_BLOOM_BITS_PER_KEY = 3


def compute_covering_ranges(values: DataFrame) -> list[tuple[int, int]]:
    """Return a few inclusive ranges covering the non-null integers in a one-column DataFrame.

    Falls back to the full 64-bit range if the values are too scattered for ranges to help.
    """
    bands = (
        values.dropna().select(F.shiftright(values.columns[0], _BAND_BITS)).distinct()
    )
    band_ids = sorted(band for (band,) in bands.limit(_MAX_BANDS + 1).collect())
    if len(band_ids) > _MAX_BANDS:
        return [(-(2**63), 2**63 - 1)]
    widest_gaps = np.sort(
        np.argsort(np.diff(band_ids), kind="stable")[1 - _MAX_RANGES :]
    )
    runs = np.split(
        band_ids,
        [gap + 1 for gap in widest_gaps if band_ids[gap + 1] > band_ids[gap] + 1],
    )
    return [
        (int(run[0]) << _BAND_BITS, ((int(run[-1]) + 1) << _BAND_BITS) - 1)
        for run in runs
        if len(run)
    ]


def in_ranges(column: str, ranges: list[tuple[int, int]]) -> Column:
    """Build a pushdown filter from :func:`compute_covering_ranges` to skip files and pages."""
    predicates = [
        f"`{column}` >= {low}L AND `{column}` <= {high}L" for low, high in ranges
    ]
    return F.expr(" OR ".join(predicates) or "false")


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys``, using a null-safe semi-join on all its columns.

    Spark broadcasts a small key set, but would shuffle all the rows for a large one. In that case
    a Bloom filter of bounded size is broadcast instead, and only its candidate matches are joined.
    """
    candidates = (
        rows if _fits_broadcast(keys) else _join_bloom_filter(rows, keys, "left_semi")
    )
    return join_skewed(candidates, keys, keys.columns, "left_semi")


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that :func:`with_keys` excludes. Bloom filter misses are not shuffled."""
    if _fits_broadcast(keys):
        return join_skewed(rows, keys, keys.columns, "left_anti")
    candidates = _join_bloom_filter(rows, keys, "left_semi")
    false_positives = join_skewed(candidates, keys, keys.columns, "left_anti")
    return _join_bloom_filter(rows, keys, "left_anti").union(false_positives)


def _join_bloom_filter(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join rows to a blocked Bloom filter of ``keys`` that stores each key's bits in one word."""
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(
        F.shiftright(key_hash, 6 * _BLOOM_BITS_PER_KEY), F.lit(_SIEVE_WORDS)
    )
    mask = F.lit(0)
    for hash_index in range(_BLOOM_BITS_PER_KEY):
        bit_index = F.shiftright(key_hash, 6 * hash_index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
