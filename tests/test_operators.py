"""Tests for the general-purpose operators against brute-force reference results."""

import bisect
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from answerpace.functions.means import exact_mean
from answerpace.operators import cleaning, lookups, ordering, quantiles, queries
from answerpace.operators.joins import join_as_of
from answerpace.operators.linear_systems import conjugate_gradient, solve_fixed_point
from answerpace.operators.threads import sample_threads
from answerpace.session import session_settings
from answerpace.sources.files import read_table
from tests.comparing import assert_same_rows, rows, sql_rows
from tests.measuring import LARGE_DATA_SETTINGS, find_leaked_scratch_tables
from tests.sites import DAY, at, timestamp_at

MATRIX_SCHEMA = "node long, target long, coefficient double"
CONSTANTS_SCHEMA = "node long, constant double"


def test_rows_with_any_invalid_timestamp_are_rejected(spark):
    ts = at(0)
    df = spark.createDataFrame(
        [(ts, ts), (ts, "n/a"), (None, ts)], "a string, b string"
    )
    valid_df, rejected_df = cleaning.skip_bad_timestamps(df, ["a", "b"])
    assert (rows(valid_df), rows(rejected_df)) == (
        [(ts, ts)],
        [(ts, "n/a"), (None, ts)],
    )


def test_blank_keys_are_dropped(spark):
    keys = spark.createDataFrame(
        [(k,) for k in (None, "", " \t", " ", " 1", "x")], "k string"
    )
    assert rows(cleaning.drop_blank_keys(keys, "k")) == [(" 1",), ("x",)]


def test_ranks_are_correct_across_buckets_and_ties(spark):
    rng = random.Random(0)
    totals = [
        0,
        6,
        6,
        6,
        2**62,
        2**62 + 1,
        -(2**62),
        *rng.sample(range(-5_000, 90_000), 200),
    ]
    ratios = [
        (rng.choice(["a", None]), rng.choice(totals), rng.randint(1, 4))
        for _ in range(600)
    ]
    df = spark.createDataFrame(ratios, "key string, total long, count long")
    expected = []
    for key, total, count in ratios:
        group = [Fraction(t, c) for k, t, c in ratios if k == key]
        mean = Fraction(total, count)
        rank = 1 + sum(other < mean for other in group)
        expected.append((key, total, count, rank, group.count(mean), len(group)))
    ranked = ordering.with_rank(df, exact_mean("total", "count"), ["key"])
    assert_same_rows(rows(ranked), expected)

    by_total = [
        (*row, 1 + sum(k == row[0] and t < row[1] for k, t, _ in ratios))
        for row in ratios
    ]
    assert_same_rows(
        rows(ordering.with_continuous_rank(df, ["key"], "total")), by_total
    )


def test_exact_order_statistics_of_weighted_values(spark):
    rng = random.Random(0)
    weighted_rows = [
        (
            size,
            rng.choice([-1, 65_535, 65_536, rng.randrange(10**7)]),
            rng.choice([1, 1, 2, 9]),
        )
        for size in (1, 2, 3, 10, 11, 500)
        for _ in range(size)
    ]
    groups = defaultdict(list)
    for key, value, weight in weighted_rows:
        groups[key] += [value] * weight
    probabilities, expected = (0.0, 0.5, 0.9, 1.0), []
    for key, values in groups.items():
        trimmed = sorted(values)[len(values) // 10 : len(values) - len(values) // 10]
        expected.append(
            (
                key,
                *np.quantile(values, probabilities).tolist(),
                sum(trimmed) / len(trimmed),
            )
        )

    df = spark.createDataFrame(weighted_rows, "key long, value long, weight long")
    quantile_exprs = [quantiles.quantile("value", p) for p in probabilities]
    positions = quantiles.value_positions(df, ["key"], "value")
    actual = positions.groupBy("key").agg(
        *quantile_exprs, quantiles.trimmed_mean("value", 10)
    )
    assert_same_rows(rows(actual), expected)


def test_approx_quantiles_stay_within_rank_error_with_large_weights(spark):
    weight = F.when(F.col("id") % 9_001 == 0, 2**33 + 5).otherwise(
        F.col("id") % 7 * 10**6 + 1
    )
    df = spark.range(60_000, numPartitions=16).withColumns(
        {"key": F.lit(1), "weight": weight}
    )
    probabilities = {f"q{n}": n / 20 for n in range(1, 20)}
    ((_, total, *estimates),) = rows(
        quantiles.estimate_quantiles(df, ["key"], "id", probabilities)
    )
    cumulative_weights = np.cumsum([weight for (weight,) in rows(df, "weight")])
    assert total == cumulative_weights[-1]
    for p, estimate in zip(probabilities.values(), estimates):
        low, high = np.searchsorted(
            cumulative_weights, [(p - 0.005) * total, (p + 0.005) * total]
        )
        assert low <= estimate <= high


def test_as_of_join(spark):
    rng = random.Random(0)

    def random_timestamp():
        return timestamp_at(
            rng.randrange(12) * DAY + rng.choice([0, 0.001, 50, DAY - 0.001])
        )

    versions = {
        (rng.randrange(3), random_timestamp()): rng.choice([None, 1, 2, 3])
        for _ in range(25)
    }
    events = [(rng.randrange(4), random_timestamp()) for _ in range(300)]
    expected = []
    for key, event_time in events:
        version_times = sorted(valid_from for k, valid_from in versions if k == key)
        idx = bisect.bisect_right(version_times, event_time)
        expected.append(
            (key, event_time, versions[key, version_times[idx - 1]] if idx else None)
        )
    joined = join_as_of(
        spark.createDataFrame(events, "key long, ts timestamp"),
        spark.createDataFrame(
            [(*k, v) for k, v in versions.items()], ["key", "since", "value"]
        ),
        "key",
        "ts",
        "since",
    )
    assert_same_rows(rows(joined), expected)


def test_fixed_point_matches_a_dense_solve(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 30)) * (rng.random((30, 30)) < 0.15)
    matrix *= 0.5 / np.abs(np.linalg.eigvals(matrix)).max()
    constants = rng.normal(size=30)
    entries = [(int(j), int(i), float(matrix[i, j])) for i, j in zip(*matrix.nonzero())]
    solution = solve_fixed_point(
        spark.createDataFrame(entries, MATRIX_SCHEMA),
        spark.createDataFrame(list(enumerate(constants.tolist())), CONSTANTS_SCHEMA),
    )
    expected = np.linalg.solve(np.eye(30) - matrix, constants)
    assert dict(rows(solution)) == pytest.approx(dict(enumerate(expected)), abs=1e-8)


def test_fixed_point_converges_on_tree_with_single_sink(spark):
    depth = 11
    nodes = spark.range(1, 2**depth).toDF("node")
    matrix = nodes.filter("node > 1").selectExpr(
        "node", "node div 2 target", "0.85D coefficient"
    )
    solution = solve_fixed_point(
        matrix, nodes.withColumn("constant", F.lit(1.0)), max_cycles=3
    )
    expected_root = sum(1.7**level for level in range(depth))
    assert rows(solution.filter("node = 1")) == [
        (1, pytest.approx(expected_root, rel=1e-9))
    ]


def test_solvers_retain_only_scratch_tables_backing_their_results(spark):
    nodes = spark.range(5).select(
        F.col("id").alias("node"), (F.col("id") + 1.0).alias("constant")
    )
    ring = nodes.selectExpr("node", "(node + 1) % 5 AS target", "0.5D AS coefficient")
    assert set(
        find_leaked_scratch_tables(spark, lambda: solve_fixed_point(ring, nodes))
    ) == {"gains"}

    def reverse_vector(vector):
        return vector.withColumn("node", 4 - F.col("node"))

    equations = nodes.withColumn("diagonal", F.lit(3.0))
    assert find_leaked_scratch_tables(
        spark, lambda: conjugate_gradient(equations, reverse_vector)
    ) == ["descent"]


@pytest.mark.parametrize("count", [0, 3, 500, 30_000])
def test_bounded_number_of_ranges_covers_all_non_null_values(spark, count):
    extremes = spark.createDataFrame(
        [(-(2**63),), (2**63 - 1,), (None,)][-count or 2 :], "id long"
    )
    values = spark.range(count).select(F.xxhash64("id").alias("id")).union(extremes)
    ranges = lookups.compute_covering_ranges(values)
    assert len(ranges) <= 64
    assert (
        values.filter(lookups.in_ranges("id", ranges)).count()
        == values.dropna().count()
    )


def test_key_lookups_are_exact_with_saturated_bloom_filter(spark):
    df = spark.range(3_000).select(F.nullif("id", F.lit(7)).alias("id"))
    keys = df.filter("id % 5 = 0 OR id IS NULL")
    with session_settings(spark, LARGE_DATA_SETTINGS), mock.patch.object(
        lookups, "_SIEVE_WORDS", 16
    ):
        assert_same_rows(rows(lookups.with_keys(df, keys)), rows(keys))
        assert_same_rows(
            rows(lookups.without_keys(df, keys)), rows(df.filter("id % 5 > 0"))
        )


def test_fixed_point_raises_on_unsolvable_system(spark):
    matrix = spark.createDataFrame([(0, 0, 1.0)], MATRIX_SCHEMA)
    constants = spark.createDataFrame([(0, 1.0)], CONSTANTS_SCHEMA)
    with pytest.raises(RuntimeError, match="No convergence"):
        solve_fixed_point(matrix, constants, steps_per_cycle=2, max_cycles=2)


@pytest.mark.parametrize("site", ["messy_site", "large_site"])
def test_sample_contains_ten_percent_of_threads_with_all_their_posts(
    spark, request, site
):
    data_dir = request.getfixturevalue(site)
    all_posts = sql_rows(
        data_dir,
        """SELECT coalesce(CASE WHEN posttypeid = 2 THEN parentid END, id) AS thread_id,
                  id, posttypeid, acceptedanswerid, creationdate, owneruserid
           FROM posts WHERE thread_id IS NOT NULL""",
    )
    sample = rows(queries.sample_threads(spark, data_dir))
    sampled_ids = {row[0] for row in sample}
    assert Counter(sample) == Counter(row for row in all_posts if row[0] in sampled_ids)
    thread_ids = sorted({row[0] for row in all_posts})
    for ids in (
        thread_ids,
        thread_ids[: len(thread_ids) // 2],
        thread_ids[len(thread_ids) // 2 :],
    ):
        assert (
            abs(len(sampled_ids & set(ids)) - len(ids) / 10)
            <= 1.5 * math.sqrt(len(ids)) + 1
        )


def test_thread_sampling_depends_only_on_seed(spark, small_site):
    posts = read_table(spark, small_site, "posts")
    baseline = sample_threads(posts).filter("posttypeid = 1")
    questions = posts.filter("posttypeid = 1").repartition(5)
    assert_same_rows(rows(sample_threads(questions)), rows(baseline))
    assert set(rows(sample_threads(questions, seed=1), "id")) != set(
        rows(baseline, "id")
    )
