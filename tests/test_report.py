"""Tests for the DataFrame, SQL and XML dump reports against hand-computed results."""

import logging
import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from answerpace import (
    fast_responders,
    fast_responders_from_xml,
    fast_responders_sql,
    publish_report,
)
from answerpace.plans.dump_report import dump_to_catalog_report, stage_answer_delays
from answerpace.plans.report import publish_report_tsv
from answerpace.sources.catalog import scratch_database
from answerpace.sources.dumps import (
    ingest_posts_xml,
    ingest_users_xml,
    write_posts_dump,
)
from tests.comparing import assert_same_rows, rows
from tests.measuring import count_scanned_rows
from tests.sites import DAY, make_df, question, accepted_pair

# Both dumps are synthetic test data.
POSTS_DUMP = """<?xml version="1.0" encoding="utf-8"?>
<posts>
  <row Id="1" PostTypeId="1" AcceptedAnswerId="2" CreationDate="2020-01-01T00:00:00.000" />
  <row Id="2" PostTypeId="2" CreationDate="2020-01-01T00:01:00.000" OwnerUserId="101" />
  <row Id="3" PostTypeId="1" AcceptedAnswerId="4" CreationDate="2020-01-01T00:00:00.000" />
  <row Id="4" PostTypeId="2" CreationDate="2020-01-01T00:03:00.000" OwnerUserId="101"/>
  <row Id="5" PostTypeId="1" AcceptedAnswerId="6" CreationDate="2020-01-01T00:00:00.000" />
  <row Id="6" PostTypeId="2" CreationDate="2020-01-01T00:00:18.000" OwnerUserId="102" />
  <row Id="7" PostTypeId="1" AcceptedAnswerId="8" CreationDate="2020-01-01T00:00:00.000" />
  <row Id="8" PostTypeId="2" CreationDate="2020-01-01T00:00:18.600" OwnerUserId="102" />
  <row Id="9" PostTypeId="1" AcceptedAnswerId="10" CreationDate="2020-01-01T00:00:00.900" />
  <row Id="10" PostTypeId="2" CreationDate="2020-01-01T00:00:19.200" OwnerUserId="102" />
  <row Id="11" PostTypeId="1" AcceptedAnswerId="12" CreationDate="2020-01-01T00:00:00.000" />
  <row Id="12" PostTypeId="2" CreationDate="2020-01-01T00:00:35.100" OwnerUserId="102" />
  <row Id="13" PostTypeId="1" AcceptedAnswerId="15" CreationDate="2020-01-01T00:00:00.000" />
  <row Id="14" PostTypeId="1" AcceptedAnswerId="15" CreationDate="2020-01-01T00:00:00.000" />
  <row Id="15" PostTypeId="2" CreationDate="2020-01-01T00:02:00.000" OwnerUserId="7" />
  <row Id="16" PostTypeId="1" AcceptedAnswerId="19" CreationDate="2020-01-01T00:00:00.000" />
  <row Id="17" PostTypeId="1" AcceptedAnswerId="19" CreationDate="2020-01-01T00:09:00.000" />
  <row Id="18" PostTypeId="1" AcceptedAnswerId="19" CreationDate="n/a" />
  <row Id="19" PostTypeId="2" CreationDate="2020-01-01T00:05:00.000" OwnerUserId="103" />
  <row Id="20" PostTypeId="1" AcceptedAnswerId="22" CreationDate="2020-01-01T00:00:00.000" />
  <row Id="21" PostTypeId="1" AcceptedAnswerId="22" CreationDate="2020-01-01T00:00:00.000" />
  <row Id="22" PostTypeId="2" CreationDate="2020-01-01T00:01:00.000" />
  <row Id="23" PostTypeId="1" AcceptedAnswerId="25" CreationDate="2020-01-01T00:00:00.000" />
  <row Id="24" PostTypeId="1" AcceptedAnswerId="25" CreationDate="2020-01-01T00:00:00.000" />
  <row Id="25" PostTypeId="2" CreationDate="2020-01-01T00:01:00.000" OwnerUserId="999" />
  <row Id="26" PostTypeId="1" CreationDate="2020-01-01T00:00:00.000" />
  <row Id="27" PostTypeId="1" AcceptedAnswerId="500" CreationDate="2020-01-01T00:00:00.000" />
  <row Id="28" PostTypeId="1" AcceptedAnswerId="29" CreationDate="2020-01-01T00:00:00.000" />
  <row Id="29" PostTypeId="5" CreationDate="2020-01-01T00:07:00.000" OwnerUserId="101" />
  <row Id="30" PostTypeId="2" CreationDate="2020-01-01T00:08:00.000" OwnerUserId="101" />
</posts>
"""
USERS_DUMP = """<?xml version="1.0" encoding="utf-8"?>
<users>
  <row Id="7" Reputation="3" />
  <row Id="101" Reputation="500" DisplayName="Ann" />
  <row Id="102" Reputation="20" DisplayName="B&amp;B" Location="" />
  <row Id="103" Reputation="7" DisplayName="Cy" />
  <row Id="104" Reputation="1" DisplayName="Idle" />
  <row Id=" " Reputation="1" DisplayName="No id" />
</users>
"""
WHOLE_SECOND_REPORT = [
    (102, 0.45, 2, "B&amp;B", 20),
    (7, 2.0, 2, None, 3),
    (101, 2.0, 2, "Ann", 500),
]
MILLISECOND_FILE = "0.4\t102\tB&amp;B\t3\n2.0\t7\t\t2\n2.0\t101\tAnn\t2\n"


@pytest.fixture
def dumps(tmp_path):
    (tmp_path / "posts.xml").write_text(POSTS_DUMP)
    (tmp_path / "users.xml").write_text(USERS_DUMP)
    return str(tmp_path / "posts.xml"), str(tmp_path / "users.xml")


@pytest.fixture
def tables(spark, dumps):
    return ingest_posts_xml(spark, dumps[0]), ingest_users_xml(spark, dumps[1])


@pytest.fixture
def database(spark, tables):
    name = scratch_database(spark)
    for table, df in zip(["posts", "users"], tables):
        df.toDF(*map(str.upper, df.columns)).write.saveAsTable(f"{name}.{table}")
    return name


def read_single_part_file(output_dir):
    (part_file,) = Path(output_dir).glob("part-*")
    return part_file.read_bytes().decode()


def test_report_is_sorted_fastest_first(tables):
    assert rows(fast_responders(*tables).drop("user_id")) == WHOLE_SECOND_REPORT


@pytest.mark.parametrize("thresholds", [(0.3, 2), (0, 1), (1, 1), (0.25, 4)])
def test_sql_report_matches_dataframe_report(spark, tables, database, thresholds):
    sql_report = fast_responders_sql(
        spark, f"{database}.posts", f"{database}.users", *thresholds
    )
    assert (
        rows(sql_report)
        == rows(fast_responders(*tables, *thresholds).drop("user_id"))
        != []
    )


def test_report_accepts_numeric_columns_stored_as_strings(spark, tables):
    database = scratch_database(spark)
    names = [f"{database}.posts", f"{database}.users"]
    for name, df in zip(names, tables):
        string_df = df.select(
            [F.coalesce(df[c].cast("string"), F.lit("")) for c in df.columns]
        )
        string_df.toDF(*df.columns).write.saveAsTable(name)
    expected = [(*row[:3], row[3] or "", row[4]) for row in WHOLE_SECOND_REPORT]
    assert rows(fast_responders_sql(spark, *names)) == expected
    assert (
        rows(publish_report(spark, f"{database}.report", *names).drop("user_id"))
        == expected
    )


def test_non_string_dates_raise_instead_of_producing_empty_report(
    spark, tables, database
):
    timestamp_df = tables[0].withColumn("creationdate", F.current_timestamp())
    timestamp_df.write.saveAsTable(f"{database}.stamped")
    with pytest.raises(TypeError, match="creationdate is timestamp"):
        publish_report(
            spark, f"{database}.report", f"{database}.stamped", f"{database}.users"
        )


def test_publish_prints_preview_and_never_overwrites_table(spark, database, capsys):
    names = [f"{database}.{table}" for table in ("report", "posts", "users")]
    assert rows(publish_report(spark, *names).drop("user_id")) == WHOLE_SECOND_REPORT
    preview = capsys.readouterr().out
    assert preview.index("B&amp;B") < preview.index("Ann")
    with pytest.raises(AnalysisException, match="already exists"):
        publish_report(spark, *names, min_answers=1)
    assert spark.table(names[0]).count() == 3


def test_dump_report_writes_staging_data_and_one_sorted_file(
    spark, dumps, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING):
        fast_responders_from_xml(spark, *dumps, str(tmp_path / "out"))
    assert read_single_part_file(tmp_path / "out") == MILLISECOND_FILE
    for stage in ("out-stage-1", "out-stage-2"):
        assert list((tmp_path / stage).glob("*.snappy.parquet"))
    assert "Skipped 1 pairs" in caplog.text
    assert rows(spark.read.parquet(str(tmp_path / "out-bad-dates")), "answer_id") == [
        (19,)
    ]


def test_dump_report_overwrites_stale_output(spark, dumps, tmp_path):
    for stale_dir in ("out", "out-stage-1", "out-stage-2"):
        (tmp_path / stale_dir).mkdir()
        (tmp_path / stale_dir / "part-99999").write_text("left by a stopped run")
    fast_responders_from_xml(spark, *dumps, str(tmp_path / "out"))
    assert read_single_part_file(tmp_path / "out") == MILLISECOND_FILE


def test_failed_dump_report_preserves_previous_output(spark, dumps, tmp_path):
    fast_responders_from_xml(spark, *dumps, str(tmp_path / "out"))
    with pytest.raises(AnalysisException):
        fast_responders_from_xml(
            spark, str(tmp_path / "absent"), dumps[1], str(tmp_path / "out")
        )
    assert read_single_part_file(tmp_path / "out") == MILLISECOND_FILE


def test_dump_report_refuses_to_overwrite_its_input(spark, dumps, tmp_path):
    with pytest.raises(ValueError, match="would replace the input"):
        fast_responders_from_xml(spark, *dumps, str(tmp_path))


def test_duplicate_users_fan_out_table_rows_but_multiply_dump_counts(spark, dumps):
    duplicates = [
        line for line in USERS_DUMP.splitlines(True) if "Ann" in line or "Cy" in line
    ]
    Path(dumps[1]).write_text(USERS_DUMP + "".join(duplicates))
    report = fast_responders(
        ingest_posts_xml(spark, dumps[0]), ingest_users_xml(spark, dumps[1])
    )
    assert rows(report, "user_id", "answers_count") == [
        (102, 2),
        (7, 2),
        (101, 2),
        (101, 2),
    ]
    dump_report = fast_responders_from_xml(spark, *dumps)
    assert rows(dump_report)[2:] == [(2.0, 101, "Ann", 4), (5.0, 103, "Cy", 2)]


def test_both_precisions_match_on_whole_seconds_in_any_line_order(spark, dumps):
    lines = re.sub(r"\.\d{3}", ".000", POSTS_DUMP).splitlines()
    Path(dumps[0]).write_text("\n".join(reversed(lines)))
    dump_report = fast_responders_from_xml(spark, *dumps)
    posts = ingest_posts_xml(spark, dumps[0]).repartition(5)
    table_report = fast_responders(posts, ingest_users_xml(spark, dumps[1]))
    assert rows(dump_report) == rows(table_report, *dump_report.columns)
    assert rows(table_report.drop("user_id")) == WHOLE_SECOND_REPORT


def test_restaging_delays_overwrites_previous_output(spark, dumps, tmp_path):
    assert stage_answer_delays(spark, dumps[0], str(tmp_path / "delays")).count() == 10
    restaged = stage_answer_delays(
        spark, dumps[0], str(tmp_path / "delays"), min_delay_minutes=2
    )
    rdd_rows = spark.sparkContext.sequenceFile(str(tmp_path / "delays")).collect()
    assert (
        sorted(rows(restaged)) == sorted(rdd_rows) == [(101, 180_000), (103, 300_000)]
    )


def test_unrelated_hot_keys_do_not_change_the_staged_delays(spark, dumps, tmp_path):
    orphan = '<row PostTypeId="1" AcceptedAnswerId="-1" CreationDate="2020-01-01T00:00:00.000" />'

    def stage_delays(orphan_count):
        Path(dumps[0]).write_text(POSTS_DUMP * 2 + f"{orphan}\n" * orphan_count)
        fast_responders_from_xml(spark, *dumps, f"{tmp_path}/out")
        return rows(spark.read.parquet(f"{tmp_path}/out-stage-1"))

    assert_same_rows(stage_delays(0), stage_delays(2_000))


def test_every_well_formed_row_element_is_loaded_into_the_catalog(
    spark, dumps, tmp_path
):
    xml = POSTS_DUMP.replace('<row Id="1" ', '<row\tId="1" ').replace(
        '"101"/>', '"101"></row>'
    )
    Path(dumps[0]).write_text(
        f'{xml}<row/>\n<row></row>\n<row\tId="cut\n<rows Id="1"/>\n'
    )
    database = scratch_database(spark)
    location = f"{tmp_path}/tables"
    report = rows(dump_to_catalog_report(spark, *dumps, database, location))
    assert report[1:] == WHOLE_SECOND_REPORT[1:]
    assert spark.table(f"{database}.posts").count() == 32
    quarantine = spark.read.parquet(f"{location}/posts/part=quarantined")
    assert rows(quarantine, "corrupt_line") == [('<row\tId="cut',)]
    assert ingest_posts_xml(spark, dumps[0], decode_entities=True).count() == 29


def test_reloading_dumps_is_idempotent(spark, dumps, tmp_path):
    target = scratch_database(spark), str(tmp_path / "site tables 100%")
    first_report = rows(dump_to_catalog_report(spark, *dumps, *target))
    assert first_report == [(102, 0.45, 2, "B&B", 20), *WHOLE_SECOND_REPORT[1:]]
    assert rows(dump_to_catalog_report(spark, *dumps, *target)) == first_report
    assert spark.table(f"{target[0]}.posts").count() == 30


def test_report_avoids_full_scan_of_loaded_posts(spark, dumps, tmp_path):
    posts = [
        post
        for n in range(1, 20_001)
        for post in [*accepted_pair(n, 7), question(-n, 0)]
    ]
    write_posts_dump(make_df(spark, "posts", posts).coalesce(1), f"{tmp_path}/dump")
    target = scratch_database(spark), f"{tmp_path}/tables"
    report = dump_to_catalog_report(spark, f"{tmp_path}/dump", dumps[1], *target)
    assert 40_000 < count_scanned_rows(spark, report.collect) < len(posts)
    assert set(rows(report, "owneruserid", "mean_time_delta", "answers_count")) == {
        (7, 1, 20_000)
    }


def test_catalog_load_preserves_posts_with_null_invalid_or_duplicate_keys(
    spark, dumps, tmp_path
):
    edge_cases = [
        {},
        {"id": 5},
        {"posttypeid": -9},
        {"acceptedanswerid": 3},
        question(None, 0, 3),
    ]
    posts = make_df(spark, "posts", (edge_cases + accepted_pair(1, 7)) * 2)
    write_posts_dump(posts, f"{tmp_path}/dump")
    target = scratch_database(spark), f"{tmp_path}/tables"
    report = dump_to_catalog_report(spark, f"{tmp_path}/dump", dumps[1], *target)
    assert_same_rows(rows(spark.table(f"{target[0]}.posts")), rows(posts))
    assert set(rows(report, "owneruserid", "answers_count")) == {(7, 8)}


def test_catalog_load_does_not_overwrite_unrelated_tables(
    spark, dumps, database, tmp_path
):
    with pytest.raises(ValueError, match="already exists"):
        dump_to_catalog_report(spark, *dumps, database, str(tmp_path / "tables"))
    assert spark.table(f"{database}.posts").count() == 30


def test_tsv_report_preserves_column_alignment(spark, tmp_path):
    names = [None, "", 'a\t"b"\r\n', "😀", "￥"]
    posts = make_df(spark, "posts", accepted_pair(1, 2**40) + accepted_pair(2, 2**40))
    users = make_df(
        spark, "users", [{"id": 2**40, "displayname": name} for name in names]
    )
    publish_report_tsv(posts, users, str(tmp_path / "out"))
    fields = ["", "", 'a "b"  ', "￥", "😀"]
    assert read_single_part_file(tmp_path / "out") == "".join(
        f"1.0\t{2**40}\t{f}\t2\n" for f in fields
    )


def test_duplicates_on_both_sides_are_counted_without_join_explosion(spark):
    copies, delay = 1_000_000, 400 * DAY
    thread = make_df(spark, "posts", accepted_pair(1, 7, delay))
    posts = thread.selectExpr("*", f"explode(sequence(1, {copies}))")
    report = fast_responders(posts, make_df(spark, "users", [{"id": 7}]))
    assert copies**2 * delay > 2**63
    assert rows(report, "mean_time_delta", "answers_count") == [(delay / 60, copies**2)]
