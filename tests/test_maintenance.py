"""Tests for incremental table maintenance with late, replayed and interrupted batches."""

import datetime
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from answerpace.definitions import sql_definitions
from answerpace.maintenance import monthly_totals
from answerpace.maintenance.batches import split_by_arrival_time
from answerpace.maintenance.live_report import IncrementalReport
from answerpace.maintenance.merged_posts import MergedPosts
from answerpace.maintenance.profile_history import ProfileHistory
from answerpace.sources.files import read_table, read_tables, table_path
from tests.comparing import assert_same_rows, rows, run_sql, to_tuples
from tests.failures import stopped_at
from tests.measuring import count_scanned_rows
from tests.sites import DAY, answer, at, change, make_df, timestamp_at, accepted_pair


def test_arrival_batches_cover_every_change_once_and_in_order(spark, messy_site):
    changes = read_table(spark, messy_site, "post_changes").select(
        "received_at", "change_id"
    )
    batches = [sorted(rows(batch)) for batch in split_by_arrival_time(changes, 4)]
    assert len(batches) == 4
    assert sum(batches, []) == sorted(rows(changes))


def test_stale_changes_do_not_overwrite_updates_or_undo_deletes(spark, tmp_path):
    merged = MergedPosts(spark, str(tmp_path))
    merged.create(
        make_df(spark, "posts", [{"id": 1}, {"id": 1}, {"id": 2}, {"id": None}])
    )
    newer = [
        change(5, 50, {"id": 1, "body": "new"}),
        change(6, 50, {"id": 2}, is_deleted=True),
    ]
    older = [
        change(9, 40, {"id": 1, "body": "old"}),
        change(4, 50, {"id": 2, "body": "old"}),
    ]
    for batch in (newer, older, newer):
        merged.merge(make_df(spark, "post_changes", batch))
        assert_same_rows(rows(merged.read(), "id", "body"), [(1, "new"), (None, None)])
    assert rows(merged.changed_ids(2)) == rows(merged.changed_ids(3)) == []

    merged.table.compact()
    merged.merge(make_df(spark, "post_changes", older))
    assert merged.read().count() == 2
    merged.merge(
        make_df(spark, "post_changes", [change(7, 50, {"id": 2, "body": "restored"})])
    )
    assert rows(merged.read().filter("id = 2"), "body") == [("restored",)]


def test_only_affected_responders_are_rewritten(spark, tmp_path):
    posts = [post for i in range(7) for post in accepted_pair(i, responder=i // 2)]
    users = make_df(spark, "users", [{"id": user_id} for user_id in range(4)])
    report = IncrementalReport(spark, str(tmp_path), users)
    report.create(make_df(spark, "posts", posts))
    owner_change = change(1, 0, answer(1, 180, owner=3))
    noop_change = change(2, 0, posts[5])
    report.apply(make_df(spark, "post_changes", [owner_change, noop_change]))

    written = rows(report.live.report.changes(1), "owneruserid", "is_removed")
    assert sorted(written) == [(0, True), (3, False)]
    current = sorted(rows(report.read().drop("displayname")))
    assert current == [(1, 1.0, 2, 2), (2, 1.0, 2, 2), (3, 2.0, 2, 1)]


def test_single_change_batch_scans_small_fraction_of_posts(spark, tmp_path):
    hashed_id = F.xxhash64("id") % 2**40
    threads = spark.range(300_000).select(
        (2 * hashed_id).alias("first"), F.col("id").alias("user")
    )
    posts = threads.selectExpr(
        f"stack(2, first, 1, first + 1, '{at(0)}', first + 1, 2, NULL, '{at(60)}')",
        "user div 2",
    ).toDF("id", "posttypeid", "acceptedanswerid", "creationdate", "owneruserid")
    report = IncrementalReport(
        spark, str(tmp_path), make_df(spark, "users", [{"id": 0}])
    )
    report.create(posts)
    delay_change = change(1, 0, answer(threads.first()["first"] + 1, 180, owner=0))
    batch = make_df(spark, "post_changes", [delay_change])
    assert 0 < count_scanned_rows(spark, lambda: report.apply(batch)) < 30_000
    assert rows(report.read().drop("displayname")) == [(0, 2.0, 2, 2)]


def test_reading_previous_counts_from_missing_version_raises(spark, tmp_path):
    report = IncrementalReport(
        spark, str(tmp_path), make_df(spark, "users", [{"id": 7}])
    )
    report.create(make_df(spark, "posts", accepted_pair(1, 7) + accepted_pair(2, 7)))
    report.apply(
        make_df(spark, "post_changes", [change(1, 0, answer(3, 180, owner=7))])
    )
    report.live.totals.compact()
    shutil.rmtree(tmp_path / "totals" / "delta-000000")
    assert rows(report.read(since=1), "previous_count") == [(2,)]
    with pytest.raises(FileNotFoundError, match="Version 0"):
        report.read()


def test_incremental_report_recovers_from_failure_at_any_write(
    spark, messy_site, tmp_path
):
    posts, changes, users = read_tables(
        spark, messy_site, "posts", "post_changes", "users"
    )

    def restart_report():
        report = IncrementalReport(spark, str(tmp_path), users)
        report.create(posts)
        return report

    with stopped_at("report"):
        restart_report()
    for batch, table in zip(
        split_by_arrival_time(changes), ["totals", "posts", "report"], strict=True
    ):
        report = restart_report()
        with stopped_at(table):
            report.apply(batch)
    report.apply(changes)
    expected = run_sql(messy_site, sql_definitions()["fast_responders_incremental"])
    assert_same_rows(rows(report.read().drop("displayname")), to_tuples(expected))


def test_late_changes_split_and_merge_profile_versions(spark, tmp_path):
    history = ProfileHistory(spark, str(tmp_path))

    def merge_and_read(*changes):
        batch = [
            change(n, day * DAY, {"id": 1, "displayname": name})
            for n, day, name in changes
        ]
        history.merge(make_df(spark, "user_changes", batch))
        return sorted(
            rows(history.read(), "version_no", "displayname", "valid_from", "valid_to")
        )

    day1, day2, day3 = (timestamp_at(day * DAY) for day in (1, 2, 3))
    assert merge_and_read((1, 1, "a"), (9, 3, "a")) == [(1, "a", day1, None)]
    with stopped_at("history"):
        merge_and_read((4, 2, "b"))
    split_versions = [(1, "a", day1, day2), (2, "b", day2, day3), (3, "a", day3, None)]
    assert merge_and_read((4, 2, "b"), (3, 2, "outranked")) == split_versions
    assert merge_and_read((5, 2, "a")) == [(1, "a", day1, None)]


def test_profile_history_is_independent_of_batch_boundaries(
    spark, messy_site, tmp_path
):
    changes = pq.read_table(table_path(messy_site, "user_changes")).to_pylist()
    history = ProfileHistory(spark, str(tmp_path))
    for batch in (changes[:300], changes[290:-20], changes[-20:]):
        history.merge(make_df(spark, "user_changes", batch))
    expected = run_sql(messy_site, sql_definitions()["user_profile_history"])
    assert_same_rows(rows(history.read()), to_tuples(expected))


@pytest.mark.parametrize("february", [[], [120, 240]], ids=["emptied", "changed"])
def test_refresh_month_overwrites_only_target_partition(spark, tmp_path, february):
    path = tmp_path / "totals"
    month = datetime.date(2023, 2, 14)
    posts = (
        accepted_pair(1, 7)
        + accepted_pair(2, 7, 600, asked=31 * DAY - 1)
        + accepted_pair(3, 7, asked=70 * DAY)
    )
    monthly_totals.write_monthly_totals(make_df(spark, "posts", posts), str(path))
    other_partition_files = sorted(path.glob("answer_month=2023-0[13]-01/*"))

    new_posts = [
        post
        for delay in february
        for post in accepted_pair(delay, 7, delay, asked=31 * DAY - 1)
    ]
    for _ in range(2):
        monthly_totals.refresh_month(
            make_df(spark, "posts", new_posts + accepted_pair(9, 8)), str(path), month
        )
    totals = monthly_totals.read_monthly_totals(spark, str(path))
    count = 1 + len(february)
    mean = (60 + sum(february)) / 60 / count
    assert rows(monthly_totals.report_at(totals, month, min_answers=1)) == [
        (7, mean, count)
    ]
    assert (
        sorted(path.glob("answer_month=2023-0[13]-01/*")) == other_partition_files != []
    )
