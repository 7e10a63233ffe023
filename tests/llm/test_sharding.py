"""Test shard assignment against the optimal partitioning found by dynamic programming."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from answerpace.llm import queries
from answerpace.llm.sharding import (
    assign_shards,
    find_minimax_boundaries,
    text_digest,
    text_size,
    write_shards,
)
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    get_physical_plan,
    read_stored_rows,
)


def optimal_capacity(sizes, num_shards):
    ends = np.cumsum([0, *sizes])
    best = ends
    for _ in range(num_shards - 1):
        best = [
            np.maximum(best[: n + 1], end - ends[: n + 1]).min()
            for n, end in enumerate(ends)
        ]
    return best[-1]


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_query_balances_shards_optimally_without_splitting_groups(spark, corpus):
    docs = read_stored_rows(corpus, "documents", "doc_id", "text")
    texts = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    result = rows(queries.balanced_shards(spark, corpus))
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert_same_rows([(*row[:4], row[6]) for row in result], expected)
    assert_contiguous_slots(row[4:6] for row in result)
    assert len({row[1:5] for row in result}) == len({text for _, text in texts})

    group_sizes, shard_sizes = Counter(), Counter()
    for _, text in texts:
        group_sizes[hashlib.sha256(text).digest()] += len(text) + 1
    for row in result:
        shard_sizes[row[4]] += row[1]
    assert set(shard_sizes) <= set(range(16))
    assert max(shard_sizes.values(), default=0) == optimal_capacity(
        map(group_sizes.get, sorted(group_sizes)), 16
    )


@pytest.mark.parametrize(
    ("count", "shards", "tail"),
    [(600, 7, 3), (600, 16, 0.9), (40, 5, 0.4), (3, 8, 1), (9, 1, 1)],
)
def test_boundaries_are_optimal_with_small_page_size(spark, count, shards, tail):
    rng = random.Random(count + shards)
    sizes = [int(5 * rng.paretovariate(tail)) for _ in range(count)]
    ends = list(accumulate(sizes))
    groups = spark.createDataFrame(pa.table({"start": [0, *ends[:-1]], "end": ends}))
    boundaries = find_minimax_boundaries(groups, shards, groups_per_page=2)
    assert (
        len(boundaries) == shards - 1
        and boundaries == sorted(boundaries)
        and set(boundaries) <= set(ends)
    )
    shard_sizes = [end - start for start, end in pairwise([0, *boundaries, ends[-1]])]
    assert max(shard_sizes) == optimal_capacity(sizes, shards)


def test_skewed_group_is_not_split_and_no_shard_is_empty(spark, written_plans):
    records = [(n, "copy" if n % 3 == 0 else f"{n:04}") for n in range(6_000)]
    docs = documents(spark, records)
    assigned = assign_shards(docs, 8, text_digest(), text_size())
    assert assigned.columns == [*docs.columns, "shard", "slot"]
    result = rows(assigned)
    assert_same_rows([row[:-2] for row in result], rows(docs))
    assert_contiguous_slots(row[-2:] for row in result)
    assert len({row[-2] for row in result if row[1] == "copy"}) == 1
    assert {row[-2] for row in result} == set(range(8))
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*written_plans, get_physical_plan(assigned)])
    )


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    write_shards(documents(spark, edge_case_rows()), str(tmp_path / "out"), 3)
    written_rows = []
    for shard_dir in (tmp_path / "out").glob("shard=*"):
        table = pa.concat_tables(map(pq.read_table, sorted(shard_dir.glob("part-*"))))
        assert table["slot"].to_pylist() == list(range(len(table)))
        written_rows += zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    assert_same_rows(written_rows, edge_case_rows())
