"""Test vector similarity search against a brute-force reference."""

import math
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from answerpace.llm import queries
from answerpace.llm.embeddings import similar_vectors
from answerpace.llm.multi_index import fit_multi_index
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    expected_component_ids,
    get_physical_plan,
    read_stored_rows,
)


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosines):
    noise = rng.normal(size=vectors.shape)
    noise = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * noise


def vector_table(spark, records):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )
    extra_columns = [
        F.lit(0).alias(name)
        for name in (*CONFLICTING_COLUMNS, "copies", "cells", "links")
    ]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def brute_force(vectors):
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    ids = range(len(vectors))
    records = zip(
        ids,
        (adjacency.sum(axis=1) - 1).tolist(),
        expected_component_ids(ids, adjacency),
    )
    return [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, n_links, component_id in records
    ]


def test_query_matches_brute_force(spark, small_site):
    vectors = [
        vector
        for _, vector in sorted(
            read_stored_rows(small_site, "embeddings", "vec_id", "embedding")
        )
    ]
    result = rows(queries.near_duplicate_vectors(spark, small_site))
    assert sorted(result) == brute_force(np.array(vectors))


def test_high_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.normal(size=(3_000, 64)))
    cosines = np.concatenate([rng.uniform(0.9001, 0.91, 2_000), np.full(1_000, 0.8999)])
    vectors = np.concatenate([base, 7 * make_vectors_at_cosine(rng, base, cosines)])
    vectors_df = vector_table(spark, enumerate(vectors))
    result = similar_vectors(vectors_df, cell_size=8, sample_size=2_000)
    actual_counts = np.array([row[1] for row in sorted(rows(result))])
    exact_counts = np.array([row[1] for row in brute_force(vectors)])
    assert (
        actual_counts <= exact_counts
    ).all() and actual_counts.sum() >= 0.93 * exact_counts.sum()


def test_dense_cluster_split_into_blocks_counts_each_link_once(spark):
    rng = np.random.default_rng(1)
    background = normalize_rows(rng.normal(size=(600, 16)))
    cluster = make_vectors_at_cosine(
        rng, np.repeat(background[:1], 300, axis=0), rng.uniform(0.99, 1, 300)
    )
    chain = [background[1:2]]
    for _ in range(15):
        chain.append(make_vectors_at_cosine(rng, chain[-1], np.array([0.93])))
    vectors = np.concatenate(
        [background, cluster, cluster[:40], cluster[:1].repeat(200, axis=0), *chain]
    )
    vectors_df = vector_table(spark, enumerate(vectors))
    result = similar_vectors(vectors_df, target_recall=1.0, cell_size=16, block_size=8)
    assert sorted(rows(result)) == brute_force(vectors)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    cases = [
        ((100 + n, vector), (0, 100 + n, True))
        for n, vector in enumerate(invalid_vectors)
    ]
    cases += [
        ((1, [1e300, 0.0]), (3, 1, True)),
        ((2, [1e-300, -0.0]), (3, 1, False)),
        ((2, [1e-300, 0.0]), (3, 1, False)),
        ((None, [1.0, 0.1]), (3, 1, False)),
        ((3, [-1.0, 0.0]), (0, 3, True)),
        ((4, [1.0, 0.0, 0.0]), (1, 4, True)),
        ((5, [2.0, 0.0, 0.1]), (1, 4, False)),
        ((None, [5.0]), (0, None, True)),
    ]
    result = similar_vectors(vector_table(spark, [record for record, _ in cases]))
    assert_same_rows(
        rows(result), [(vec_id, *expected) for (vec_id, _), expected in cases]
    )


@pytest.mark.parametrize("records", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, records):
    result = rows(similar_vectors(vector_table(spark, records)))
    assert result == [(vec_id, 0, vec_id, True) for vec_id, _ in records]


def test_cells_are_probed_in_distance_order():
    vectors = normalize_rows(np.random.default_rng(2).normal(size=(400, 10)))
    index = fit_multi_index(vectors, 49, 0.9, 0.95)
    centroids = np.array(
        [np.concatenate(halves) for halves in product(*index.codebooks)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert (
        np.column_stack(list(index.traverse(vectors))) == distances.argsort(axis=1)
    ).all()


def test_higher_target_recall_probes_more_cells_but_under_ten_percent():
    vectors = normalize_rows(np.random.default_rng(3).normal(size=(8_000, 64)))
    low, high = (fit_multi_index(vectors, 1_024, 0.9, target) for target in (0.6, 0.97))
    assert low.probes < high.probes < 1_024 / 10
    assert low.recall >= 0.6 and high.recall >= 0.97


@pytest.mark.parametrize("width", [64, 384])
def test_recall_on_held_out_vectors(width):
    rng = np.random.default_rng(5)
    sample = normalize_rows(rng.normal(size=(2_048, width)))
    held_out = normalize_rows(rng.normal(size=(3_000, width)))
    neighbors = make_vectors_at_cosine(
        rng, held_out, rng.uniform(0.9, 0.92, len(held_out))
    )
    index = fit_multi_index(sample, 128**2, 0.9, 0.97)
    left_cells = index.nearest_cells(held_out)
    right_cells = index.nearest_cells(neighbors)
    probed_cells = np.where(
        left_cells[:, :1] <= right_cells[:, :1], left_cells, right_cells
    )
    recall = (
        (probed_cells == np.maximum(left_cells[:, :1], right_cells[:, :1]))
        .any(axis=1)
        .mean()
    )
    assert recall >= 0.95 and recall >= index.recall - 0.02


def test_recall_on_high_dimensional_vectors_with_small_sample(spark):
    rng = np.random.default_rng(6)
    base = normalize_rows(rng.normal(size=(2_000, 256)))
    vectors = np.concatenate(
        [base, make_vectors_at_cosine(rng, base, rng.uniform(0.9001, 0.92, len(base)))]
    )
    result = similar_vectors(
        vector_table(spark, enumerate(vectors)), cell_size=1, sample_size=768
    )
    link_counts = np.array(rows(result, "n_links"))
    assert link_counts.max() == 1 and link_counts.mean() >= 0.95


def test_loose_cluster_in_single_cell_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    center = normalize_rows(rng.normal(size=(1, 6))).repeat(500, axis=0)
    vectors = np.tile(
        make_vectors_at_cosine(rng, center, rng.uniform(0.9, 1, 500)), (2, 1)
    )[:700]
    vectors_df = vector_table(spark, enumerate(vectors))
    result = similar_vectors(vectors_df, cell_size=10**6, block_size=32)
    assert sorted(rows(result)) == brute_force(vectors)


def test_results_are_joined_back_without_embedding_as_join_key(spark):
    result = similar_vectors(
        vector_table(spark, [(1, [1.0, 2.0]), (2, [2.0, 1.0])] * 2)
    )
    assert sorted(rows(result)) == [(1, 1, 1, True)] * 2 + [(2, 1, 2, True)] * 2
    joins = re.findall(r"\w+Join .*", get_physical_plan(result))
    assert joins and not any("embedding" in join for join in joins)
