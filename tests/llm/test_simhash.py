"""Test SimHash fingerprints, BK-trees and connected components against brute-force references."""

import random
import re
from functools import reduce
from operator import xor
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from answerpace.llm import bk_trees, queries, simhash
from answerpace.llm.clusters import DisjointSets
from answerpace.session import session_settings
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    expected_component_ids,
    get_physical_plan,
    generate_prose,
    read_stored_rows,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def hamming_adjacency_matrix(values, radius):
    values = np.array(values, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= radius


def flip_random_bits(rng, value, num_bits, among=64):
    return reduce(xor, [1 << bit for bit in rng.sample(range(among), num_bits)], value)


def clustered_fingerprints(rng):
    """Generate singletons, pairs at and just past the radius, a long chain and a dense cluster."""
    values = [0, 2**64 - 1, 2**63, *[rng.getrandbits(64) for _ in range(300)]]
    values += [
        flip_random_bits(rng, value, rng.choice([4, 5])) for value in values[:200]
    ]
    for _ in range(60):
        values.append(flip_random_bits(rng, values[-1], 4))
    return values + [
        flip_random_bits(rng, values[250], rng.randrange(9), among=30)
        for _ in range(500)
    ]


def test_query_matches_brute_force(spark, corpus):
    docs = read_stored_rows(corpus, "documents", "doc_id", "text")
    ids = [doc_id for doc_id, _ in docs]
    values = [reference_fingerprint(text) for _, text in docs]
    expected = zip(
        ids,
        map("{:016x}".format, values),
        expected_component_ids(ids, hamming_adjacency_matrix(values, 4)),
    )
    assert_same_rows(rows(queries.near_duplicate_texts(spark, corpus)), list(expected))


def test_short_text_fingerprint_equals_hash_of_normalized_text(spark):
    df = spark.range(1).select(F.lit("\tOne  two\n").alias("text"))
    assert rows(df.select(simhash.simhash("text") == F.xxhash64(F.lit("one two")))) == [
        (True,)
    ]


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bk_tree_search_matches_brute_force(radius):
    values = np.array(
        list(dict.fromkeys(clustered_fingerprints(random.Random(1)))), np.uint64
    )
    offsets = np.array([0, 1, 3, 400, len(values)])
    nodes, codes = bk_trees.build_trees(values.view(np.int64), offsets)
    assert sorted(nodes.view(np.uint64)[3:400]) == sorted(values[3:400])
    match_counts = np.zeros((len(values), len(values)), int)
    for tree_id in range(4):
        tree_ids = np.full(len(values), tree_id)
        for pairs in bk_trees.search_trees(
            nodes, codes, offsets, nodes, tree_ids, radius
        ):
            np.add.at(match_counts, pairs, 1)
    assert (
        match_counts == hamming_adjacency_matrix(nodes.view(np.uint64), radius)
    ).all()


def test_bk_tree_search_prunes_edges_outside_radius():
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 2_000)
    offsets = np.array([0, len(values)])
    tree = bk_trees.build_trees(values, offsets)
    with mock.patch.object(
        bk_trees, "_hamming", wraps=bk_trees._hamming
    ) as hamming_spy:
        list(
            bk_trees.search_trees(*tree, offsets, values, np.zeros(len(values), int), 4)
        )
    assert (
        sum(len(call.args[0]) for call in hamming_spy.call_args_list)
        < len(values) ** 2 / 4
    )


@pytest.mark.parametrize(
    ("count", "masks"), [(10**5, 5), (10**8, 15), (10**10, 35), (10**13, 70)]
)
def test_neighbours_share_a_bucket_at_every_corpus_size(count, masks):
    rng = random.Random(0)
    bucket_masks = simhash.bucket_masks(count, 4, simhash.SHARD_SIZE)
    assert len(bucket_masks) == masks
    for _ in range(2_000):
        differing_bits = flip_random_bits(rng, 0, 4)
        assert any(mask & differing_bits == 0 for mask in bucket_masks)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (10, False)])
def test_sharding_skewed_bucket_preserves_components(
    spark, written_plans, limit, is_broadcast
):
    values = clustered_fingerprints(random.Random(2))
    signed = np.array(values, np.uint64).view(np.int64)
    df = spark.createDataFrame(
        pa.table({"id": range(len(values)), "fingerprint": signed})
    )
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        mock.patch.object(simhash, "MAX_BROADCAST_NODES", limit),
    ):
        result = rows(
            simhash.fingerprint_components(df, "id", 4, 16), "id", "component_id"
        )
    expected = expected_component_ids(
        range(len(values)), hamming_adjacency_matrix(values, 4)
    )
    assert sorted(result) == list(enumerate(expected))
    assert ("BroadcastExchange" in "".join(written_plans)) == is_broadcast


def test_nodes_merged_into_dense_cluster_skip_remaining_trees(spark):
    rng = random.Random(4)
    values = list(
        {flip_random_bits(rng, 0, rng.randrange(7), among=24) for _ in range(4_000)}
    )
    df = spark.createDataFrame(
        pa.table({"id": range(len(values)), "fingerprint": values})
    )
    with mock.patch.object(
        simhash, "_wave_searches", wraps=simhash._wave_searches
    ) as search_spy:
        result = rows(
            simhash.fingerprint_components(df, "id", 4, 64), "id", "component_id"
        )
    assert sorted(result) == list(
        enumerate(
            expected_component_ids(
                range(len(values)), hamming_adjacency_matrix(values, 4)
            )
        )
    )
    first_count, *later_counts = [
        call.args[0].count() for call in search_spy.call_args_list
    ]
    assert later_counts and sum(later_counts) < first_count / 20


def test_deduplication_keeps_one_row_per_cluster(spark):
    rng = random.Random(3)
    base_text, other_text, null_id_text = (generate_prose(rng, 3_000) for _ in range(3))
    expected = [
        (2, base_text + " appended"),
        (4, other_text),
        (4, "the same id"),
        (None, null_id_text),
        (7, ""),
    ]
    duplicates = [
        (3, base_text),
        (None, base_text),
        (4, other_text),
        (5, other_text),
        (8, None),
        (None, null_id_text),
    ]
    docs = documents(spark, duplicates + expected)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = simhash.drop_near_duplicates(docs)
        assert (
            get_physical_plan(result)
            .split("RoundRobin")[0]
            .count("Exchange hashpartitioning")
            == 1
        )
    assert result.columns == docs.columns
    assert_same_rows(
        rows(result),
        [(*row, None, None, None, *CONFLICTING_COLUMNS) for row in expected],
    )


def test_disjoint_sets_merge_chains_in_any_order():
    order = np.random.default_rng(0).permutation(1_000)
    sets = DisjointSets(1_000)
    sets.union(order[:499], order[1:500])
    sets.union(order[501:], order[500:-1])
    assert (
        sets.roots[order].tolist()
        == [order[:500].min()] * 500 + [order[500:].min()] * 500
    )
