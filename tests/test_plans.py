"""Tests that queries produce physical plans that scale to large and skewed data."""

import gzip
import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from answerpace import fast_responders
from answerpace.definitions import sql_definitions
from answerpace.operators.joins import join_skewed
from answerpace.operators.pairs import kept_pairs
from answerpace.quality import dump_audits
from answerpace.registry import all_queries
from answerpace.session import session_settings
from answerpace.sources import dumps, files
from answerpace.sources.dumps import ingest_users_xml
from answerpace.sources.files import read_tables
from tests.comparing import assert_same_rows, rows, run_sql, to_tuples
from tests.measuring import LARGE_DATA_SETTINGS, count_scanned_rows
from tests.sites import at, make_df, accepted_pair

QUERIES = all_queries()

# HotSpot does not JIT-compile methods above this size, which makes them about six times slower.
MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture
def final_plan(spark, capsys):
    def get_final_plan(df):
        df.toArrow()
        capsys.readouterr()
        df.explain()
        return re.sub(
            r"#\d+L?", "", capsys.readouterr().out.split("== Initial Plan ==")[0]
        )

    with session_settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield get_final_plan


@pytest.fixture
def longest_method(capsys):
    def get_max_method_size(df):
        capsys.readouterr()
        df.explain("codegen")
        return max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
        )

    return get_max_method_size


@pytest.mark.parametrize("form", ["dataframe", "sql"])
def test_report_prunes_columns_pushes_down_filters_and_avoids_udfs(
    spark, small_site, final_plan, form
):
    if form == "sql":
        plan = final_plan(QUERIES["fast_responders_sql"](spark, small_site))
    else:
        plan = final_plan(
            fast_responders(*read_tables(spark, small_site, "posts", "users"))
        )
    assert sorted(re.findall(r"FileScan parquet \[(.*?)\]", plan)) == [
        "id,posttypeid,creationdate,owneruserid",
        "id,reputation,displayname",
        "posttypeid,acceptedanswerid,creationdate",
    ]
    for predicate in (
        "EqualTo(posttypeid,1)",
        "EqualTo(posttypeid,2)",
        "IsNotNull(acceptedanswerid)",
    ):
        assert predicate in plan
    assert plan.count("RLIKE") == 2
    assert not re.search("Python|Broadcast|Cartesian|SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "scans", "posts_scans"),
    [
        ("delay_by_weekday_hour", 2, 2),
        ("delay_calendar_rollup", 2, 0),
        ("delay_by_reputation_then", 3, 0),
        ("tag_pair_delays", 2, 2),
        ("tag_response_summary", 3, 1),
        ("threshold_sweep", 3, 2),
        ("unanswered_backlog", 1, 1),
    ],
)
def test_plan_branches_reuse_scans_or_materialized_pairs(
    spark, small_site, final_plan, name, scans, posts_scans
):
    plan = final_plan(QUERIES[name](spark, small_site))
    assert (plan.count("FileScan"), plan.count("/posts.parquet")) == (
        scans,
        posts_scans,
    )
    assert not re.search("Python|Broadcast|Cartesian", plan)


@pytest.mark.parametrize("copies", [(1, 1), (300, 9), (9, 300)])
def test_duplicates_are_always_preaggregated_on_both_join_sides(
    spark, final_plan, copies
):
    posts = [post for i in range(1, 2_000) for post in accepted_pair(i, 7)]
    posts += [
        post for post, count in zip(accepted_pair(0, 7), copies) for _ in range(count)
    ]
    pairs = kept_pairs(make_df(spark, "posts", posts))
    assert len(set(re.findall(r"HashAggregate\(keys=\[(\w+)", final_plan(pairs)))) == 2
    assert pairs.agg(F.sum("weight")).first()[0] == 1_999 + copies[0] * copies[1]


def test_report_is_lazily_evaluated(spark, small_site):
    tables = read_tables(spark, small_site, "posts", "users")
    assert count_scanned_rows(spark, lambda: fast_responders(*tables)) == 0


def test_unchanged_posts_are_merged_without_a_shuffle(spark, small_site, final_plan):
    merged = QUERIES["merge_post_changes"](spark, small_site)
    unchanged_plan = final_plan(merged).split("FileScan")[0]
    assert "BroadcastHashJoin" in unchanged_plan and "Exchange" not in unchanged_plan
    expected = run_sql(small_site, sql_definitions()["merge_post_changes"])
    assert_same_rows(rows(merged), to_tuples(expected))


def test_key_audit_hashes_only_rows_with_duplicate_ids(spark, small_site, final_plan):
    plan = final_plan(QUERIES["key_integrity_audit"](spark, small_site))
    assert "SortAggregate" not in plan
    assert plan.index("sha2") < plan.index("LeftSemi")


def test_line_audit_fetches_only_lines_with_duplicate_ids(spark, small_site):
    with mock.patch.object(
        dump_audits, "with_keys", wraps=dump_audits.with_keys
    ) as lookup_spy:
        counts = rows(
            QUERIES["dump_line_audit"](spark, small_site), "verdict", "line_count"
        )
    duplicate_count = sum(
        count for verdict, count in counts if verdict == "repeated_id"
    )
    assert lookup_spy.call_args.args[1].count() == duplicate_count > 0


def test_frequent_item_sketches_merge_in_two_levels(spark, small_site, final_plan):
    plan = final_plan(QUERIES["approx_frequent_responders"](spark, small_site))
    assert re.findall(r"Exchange \w+\((\w+)", plan) == ["0", "merger"]


def test_top_n_applies_partial_group_limit_before_shuffle(
    spark, small_site, final_plan
):
    plan = final_plan(QUERIES["fastest_by_tag"](spark, small_site))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, final_plan):
    key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 5_000).alias("key")
    df = spark.range(200_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("value")
    )
    min_by_key = df.groupBy("key").agg(F.min("value").alias("least"))

    def get_aggregation_plan(joined):
        return final_plan(
            joined.groupBy("key").agg(F.count_if(F.col("value") > F.col("least")))
        )

    assert "skew=true" not in get_aggregation_plan(df.join(min_by_key, "key"))
    assert "skew=true" in get_aggregation_plan(join_skewed(df, min_by_key, ["key"]))


def test_hot_accepted_answer_id_triggers_skew_join(spark, final_plan):
    post_id = F.col("id")
    asked_at = F.date_format(F.timestamp_seconds(post_id), "yyyy-MM-dd'T'HH:mm:ss.SSS")
    posts = spark.range(300_000, numPartitions=8).select(
        "id",
        (1 + post_id % 2).alias("posttypeid"),
        F.when(post_id % 3 == 0, 1).otherwise(post_id + 1).alias("acceptedanswerid"),
        F.when(post_id % 2 == 0, asked_at).otherwise(at(0)).alias("creationdate"),
        F.lit(7).alias("owneruserid"),
    )
    assert "skew=true" in final_plan(kept_pairs(posts).agg(F.sum("weight")))


def test_only_gzip_dump_files_are_repartitioned_before_parsing(
    spark, tmp_path, final_plan
):
    lines = [f'<row Id="{user_id}" />\n' for user_id in range(200)]
    (tmp_path / "users.xml.gz").write_bytes(
        gzip.compress("".join(lines[:100]).encode())
    )
    (tmp_path / "users.xml").write_text("".join(lines[100:]))
    users = ingest_users_xml(spark, str(tmp_path))
    before_shuffle = final_plan(users).split("Exchange RoundRobinPartitioning")[1]
    assert "regexp_extract_all" not in before_shuffle
    ids, partition_ids = zip(*sorted(rows(users, "id", F.spark_partition_id())))
    assert ids == tuple(range(200))
    assert (len(set(partition_ids[:100])), len(set(partition_ids[100:]))) == (32, 1)


@pytest.mark.parametrize("name", ["ingest_posts_xml", "ingest_users_xml"])
def test_ingest_parses_lines_once_and_stays_under_jit_limit(
    spark, small_site, capsys, name
):
    df = QUERIES[name](spark, small_site).filter("id > 0 AND creationdate <> ''")
    df.explain("codegen")
    codegen_output = capsys.readouterr().out
    assert codegen_output.split("Generated code")[0].count("regexp_extract_all") == 1
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)
    ]
    assert max(method_sizes) < MAX_JIT_METHOD_BYTES


def test_export_escapes_only_string_columns_and_stays_under_jit_limit(
    spark, messy_site, final_plan, longest_method
):
    with mock.patch.object(
        dumps, "sink_overwrite", wraps=dumps.sink_overwrite
    ) as write_spy:
        QUERIES["export_posts_xml"](spark, messy_site)
    lines = write_spy.call_args.args[0]
    plan = final_plan(lines)
    assert "replace(body" in plan and "replace(cast(" not in plan
    assert longest_method(lines) < MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize("name", ["ingest_posts_xml_decoded", "dump_to_catalog_report"])
def test_ingest_decodes_lines_once_and_stays_under_jit_limit(
    spark, messy_site, final_plan, longest_method, name
):
    with mock.patch.object(
        files, "sink_partitioned", wraps=files.sink_partitioned
    ) as write_spy:
        QUERIES[name](spark, messy_site)
    assert write_spy.called
    for call in write_spy.call_args_list:
        assert final_plan(call.args[0]).count("from_xml") == 1
        assert longest_method(call.args[0]) < MAX_JIT_METHOD_BYTES
