"""Test that sketch-based estimates stay within their error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from answerpace.analytics import estimates, queries
from answerpace.sources.files import read_table
from tests.comparing import assert_same_rows, rows, sql_rows
from tests.sites import make_df, question


@pytest.fixture(params=["messy_site", "large_site"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_delay_quantiles(spark, data_dir):
    query = "SELECT tag, list(delay_seconds ORDER BY delay_seconds) FROM kept_by_tag GROUP BY 1"
    delays = dict(sql_rows(data_dir, query))
    result = rows(queries.approx_delay_quantiles(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(delays)
    for tag, count, *quantiles in result:
        assert count == len(delays[tag]) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert delays[tag][min_rank - 1] <= estimate <= delays[tag][max_rank - 1]


def test_unmatched_posts_do_not_affect_quantiles(spark, large_site):
    posts_df = read_table(spark, large_site, "posts")
    unmatched_df = make_df(spark, "posts", [question(None, 0, accepted=-1)] * 2_000)
    with_unmatched = rows(estimates.tag_delay_quantiles(posts_df.union(unmatched_df)))
    assert_same_rows(with_unmatched, rows(estimates.tag_delay_quantiles(posts_df)))


def test_distinct_responders(spark, data_dir):
    pairs = sql_rows(data_dir, "SELECT answer_month, owneruserid FROM kept")
    result = rows(queries.approx_distinct_responders(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted({month for month, _ in pairs})
    for month, pair_count, *window_estimates in result:
        ages = [
            ((month.year - m.year) * 12 + month.month - m.month, user)
            for m, user in pairs
        ]
        assert pair_count == sum(age == 0 for age, _ in ages)
        for window_months, estimate in zip((1, 12, math.inf), window_estimates):
            exact = len({user for age, user in ages if 0 <= age < window_months})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_frequency_estimates(result, counts):
    total = sum(counts.values())
    estimated = {user: estimate for user, estimate, _ in result}
    assert len(estimated) == len(result) and {row[2] for row in result} == {total}
    assert {
        user for user, count in counts.items() if count >= 0.001 * total
    } <= estimated.keys()
    for user, estimate in estimated.items():
        assert counts[user] >= 0.0005 * total >= abs(estimate - counts[user])


def test_frequent_responders(spark, data_dir):
    query = """SELECT owneruserid, count(*) FROM posts
                   WHERE posttypeid = 2 AND owneruserid IS NOT NULL GROUP BY 1"""
    counts = dict(sql_rows(data_dir, query))
    assert_frequency_estimates(
        rows(queries.approx_frequent_responders(spark, data_dir)), counts
    )


def test_frequent_responders_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    author = F.when(row_id < 300_000, row_id % 300).when(
        row_id < 500_000, -1 - row_id % 401
    )
    answers_df = spark.range(10**6, numPartitions=9).select(
        F.lit(2).alias("posttypeid"), author.otherwise(row_id).alias("owneruserid")
    )
    counts = dict(rows(answers_df.groupBy("owneruserid").count()))
    assert_frequency_estimates(rows(estimates.frequent_responders(answers_df)), counts)
