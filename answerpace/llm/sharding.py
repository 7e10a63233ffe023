"""Range-partition a corpus into shards, minimizing the size of the largest shard.

Rows form ordered groups that must not be split, and each shard is a contiguous range of groups.
A binary search finds the minimum shard capacity, using greedy packing as the feasibility check.
Rows are processed only with built-in Spark functions.
"""

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.llm.tables import unwrap_rows, with_row_number, wrap_rows
from answerpace.operators.joins import join_skewed
from answerpace.operators.ordering import with_running_total
from answerpace.session import shuffle_partitions
from answerpace.workspace import materialize

_RANGE_BUCKETS_PER_PARTITION = 4
_GROUPS_PER_PAGE = 128


def text_size(text_column: str = "text") -> Column:
    """Return the UTF-8 byte length of a text plus one separator byte. Null counts as empty."""
    return F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1


def text_digest(text_column: str = "text") -> Column:
    """Return a text's SHA-256 digest for grouping and pseudorandom order. Null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text_column, F.lit("")), 256))


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write documents as Parquet partitioned by shard, keeping identical texts adjacent.

    Each shard is written by multiple tasks; sorting its files by name gives the row order.
    Fails if ``path`` already exists.
    """
    assigned = assign_shards(docs, num_shards, text_digest(), text_size())
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def assign_shards(
    docs: DataFrame, num_shards: int, digest: Column, size: Column
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it.

    Rows are grouped and ordered by the binary ``digest``, and ``size`` is a positive row weight.
    Neither may be null. The split minimizes the largest shard for that ordering. Duplicate rows
    and rows with a null id each get their own slot. Shards are empty only if there are fewer
    groups than shards.
    """
    if num_shards < 1:
        raise ValueError("At least one shard is needed")
    rows = wrap_rows(docs, digest=digest, size=size)
    range_bucket = _digest_range_bucket(
        _RANGE_BUCKETS_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    )
    totals = rows.groupBy("digest").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    start = F.col("weight_before")
    groups = materialize(
        with_running_total(totals, [], "digest", range_bucket, "size").select(
            "digest", "rows", start.alias("start"), (start + F.col("size")).alias("end")
        ),
        "groups",
    )
    boundaries = F.lit(find_minimax_boundaries(groups, num_shards)).cast("array<long>")
    sharded = groups.withColumn(
        "shard", F.size(F.filter(boundaries, lambda x: x <= F.col("start")))
    )
    group_offsets = with_running_total(
        sharded, ["shard"], "digest", range_bucket, "rows"
    ).select("digest", "shard", F.col("weight_before").alias("first_slot"))
    numbered = with_row_number(rows, "digest", ["row.doc_id"])
    return unwrap_rows(
        join_skewed(numbered, group_offsets, ["digest"]),
        shard=F.col("shard"),
        slot=F.col("first_slot") + F.col("number"),
    )


def find_minimax_boundaries(
    groups: DataFrame, num_shards: int, groups_per_page: int = _GROUPS_PER_PAGE
) -> list[int]:
    """Return the start offset of every shard after the first.

    Each group spans ``start`` to ``end``, with offsets beginning at 0. Only a few pages of groups
    around each boundary are collected. The search treats the rest as splittable at any offset,
    which gives a lower bound on the capacity. If all resulting boundaries fall among collected
    groups, that capacity is optimal. Otherwise the missing pages are fetched and the search reruns.
    """
    total_size, max_group_size, num_groups = groups.agg(
        F.max("end"), F.max(F.col("end") - F.col("start")), F.count("*")
    ).first()
    if not num_groups:
        return []
    index = _BoundaryIndex(
        groups,
        total_size,
        page=((total_size - max_group_size) // num_groups + 1) * groups_per_page,
    )
    capacities = range(max_group_size, total_size // num_shards + max_group_size + 1)
    while True:
        first_feasible = bisect_left(
            capacities, True, key=lambda x: _is_capacity_feasible(index, num_shards, x)
        )
        index.guessed.clear()
        boundaries = _balanced_shard_boundaries(
            index, num_shards, capacities[first_feasible]
        )
        if not index.guessed:
            return boundaries
        index.fetch_guessed()


def _digest_range_bucket(num_buckets: int) -> Column:
    """Map ``digest`` to one of ``num_buckets`` equal-width, order-preserving range buckets."""
    prefix = F.conv(F.rpad(F.hex("digest"), 8, "0"), 16, 10).cast("long")
    return F.shiftright(prefix * num_buckets, 32)


class _BoundaryIndex:
    """Lazily loaded group boundaries. Any offset in an unloaded range is treated as a boundary."""

    def __init__(self, groups: DataFrame, total_size: int, page: int):
        self.total = total_size
        self.guessed: set[int] = set()
        self._groups, self._page = groups, page
        self._spans = [(0, 0), (total_size, total_size)]

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest boundaries at or before, and at or after, ``offset``."""
        offset = min(max(offset, 0), self.total)
        start, end = self._spans[bisect_right(self._spans, (offset, self.total)) - 1]
        if offset > end:
            self.guessed.add(offset)
        return (start, end) if start < offset < end else (offset, offset)

    def fetch_guessed(self) -> None:
        """Load the groups on the pages containing ``guessed`` offsets and on adjacent pages."""
        pages = sorted(
            {
                offset // self._page + step
                for offset in self.guessed
                for step in (-1, 0, 1)
            }
        )
        first_page = F.expr(f"start div {self._page}")
        last_page = F.expr(f"`end` div {self._page}")
        overlaps = F.exists(
            F.lit(pages), lambda page: page.between(first_page, last_page)
        )
        predicate = F.when(first_page == last_page, first_page.isin(pages)).otherwise(
            overlaps
        )
        spans = self._groups.filter(predicate).select("start", "end").collect()
        self._spans = sorted({*self._spans, *map(tuple, spans)})


def _is_capacity_feasible(
    index: _BoundaryIndex, num_shards: int, capacity: int
) -> bool:
    offset = 0
    for _ in range(num_shards):
        offset = index.around(offset + capacity)[0]
    return offset == index.total


def _balanced_shard_boundaries(
    index: _BoundaryIndex, num_shards: int, capacity: int
) -> list[int]:
    """Choose balanced boundaries for a feasible capacity so the last shards are not underfilled.

    Each boundary may lie anywhere between its positions under backward and forward greedy packing.
    """
    lower_bounds = [index.total]
    for _ in range(num_shards - 1):
        lower_bounds.append(index.around(lower_bounds[-1] - capacity)[1])
    boundaries = [0]
    for remaining_shards in range(num_shards - 1, 0, -1):
        target = boundaries[-1] + (index.total - boundaries[-1]) // (
            remaining_shards + 1
        )
        before, after = index.around(target)
        nearest = before if target - before <= after - target else after
        candidate = max(
            nearest, lower_bounds[remaining_shards], index.around(boundaries[-1] + 1)[1]
        )
        boundaries.append(min(candidate, index.around(boundaries[-1] + capacity)[0]))
    return boundaries[1:]
