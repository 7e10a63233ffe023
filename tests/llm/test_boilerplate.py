"""Test that a line is removed if and only if it appears on enough distinct sites."""

import re

import pytest
from pyspark.sql import functions as F

from answerpace.llm import queries
from answerpace.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    get_physical_plan,
    sql_result,
)


def test_query_matches_reference_sql(spark, corpus):
    expected = sql_result(corpus, queries.BOILERPLATE_FREE_TEXTS_SQL)
    assert_same_rows(rows(queries.boilerplate_free_texts(spark, corpus)), expected)


def test_removes_only_lines_meeting_site_threshold(spark, written_plans):
    cases = [
        ((1, "banner\nown\n\nlocal\nbanner", "a"), "own\n\nlocal", 2),
        ((2, " banner\t\r\n\ntwice\n", "b"), "\ntwice\n", 1),
        ((3, "banner", "c"), "", 1),
        ((3, "banner", "c"), "", 1),
        ((3, "other\n\nbanner", "c"), "other\n", 1),
        ((4, "local\nlocal\ntwice\nBanner", "a"), "local\nlocal\ntwice\nBanner", 0),
        ((None, "twice\nbanner\nlocal", None), "twice\nlocal", 1),
        ((5, None, "a"), None, 0),
        ((6, "", "b"), "", 0),
    ]
    docs = documents(spark, [record for record, *_ in cases])
    cleaned_df = remove_boilerplate(docs, min_sites=3)
    assert cleaned_df.columns == [*docs.columns, "lines_removed"]
    expected = [
        (doc_id, text, None, site, None, *CONFLICTING_COLUMNS, n)
        for (doc_id, _, site), text, n in cases
    ]
    assert_same_rows(rows(cleaned_df), expected)
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*written_plans, get_physical_plan(cleaned_df)])
    )
    assert "partial_hll_sketch_agg" in "".join(written_plans)
    assert re.search(r"\w+Join", get_physical_plan(cleaned_df))[0] == "ShuffledHashJoin"


def test_empty_site_name_counts_toward_threshold(spark):
    docs = documents(spark, [(1, "banner", ""), (2, "banner", "a")])
    assert rows(remove_boilerplate(docs, min_sites=2), "text") == [("",), ("",)]


def test_exact_counts_correct_hll_estimation_errors(spark):
    lines_df = spark.range(1, 900).select(
        F.col("id").alias("line_hash"),
        F.explode(F.sequence(F.lit(1), "id")).alias("number"),
    )
    lines_df = lines_df.withColumn("site", F.concat_ws("-", "line_hash", "number"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", 6))
    approx_lines = {
        line
        for line, n in rows(lines_df.groupBy("line_hash").agg(estimate))
        if n >= 300
    }
    actual_lines = [
        line for (line,) in rows(find_boilerplate_lines(lines_df, 300, sketch_bits=6))
    ]
    assert sorted(actual_lines) == list(range(300, 900)) != sorted(approx_lines)


def test_cleans_text_with_many_lines_in_linear_time(spark):
    unique_lines = [f"line {number}" for number in range(150_000)]
    docs = documents(
        spark, [(1, "\nbanner\n".join(unique_lines), "a"), (2, "banner", "b")]
    )
    cleaned_df = remove_boilerplate(docs, min_sites=2).where("doc_id = 1")
    assert rows(cleaned_df, "text", "lines_removed") == [
        ("\n".join(unique_lines), len(unique_lines) - 1)
    ]


def test_rejects_min_sites_below_two(spark):
    with pytest.raises(ValueError, match="two sites"):
        remove_boilerplate(documents(spark, []), min_sites=1)
