"""Tests for streaming jobs under restarts, batch replays and late-arriving data."""

import os
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from answerpace.definitions import sql_definitions
from answerpace.session import session_settings
from answerpace.sources.files import read_table, table_path
from answerpace.streaming.alerts import UnansweredAlerts
from answerpace.streaming.change_feeds import ChangeWindows, LatestProfiles
from answerpace.streaming.ingest import DumpIngest
from answerpace.streaming.landing import watch_dump, watch_table
from answerpace.streaming.pairs import LiveResponders, PairFeed, PairMatcher
from answerpace.streaming.sessions import AnswerSessions
from tests.comparing import assert_same_rows, rows, run_sql, to_tuples
from tests.failures import stopped_at
from tests.measuring import LARGE_DATA_SETTINGS
from tests.sites import (
    DAY,
    HOUR,
    MINUTE,
    answer,
    arrow_table,
    at,
    make_df,
    timestamp_at,
    question,
)


class LandingFolder:
    """A landing directory for one table's input files."""

    def __init__(self, spark, base_dir, name):
        self.spark = spark
        self.folder = base_dir / "landing"
        self.name = name
        self.folder.mkdir()

    def add(self, records):
        """Write the records to a new Parquet file and return a stream to start or restart a job with."""
        path = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(arrow_table(self.name, records), path)
        return watch_table(self.spark, str(self.folder), self.name)


@pytest.mark.parametrize(
    ("name", "job_class", "source", "table"),
    [
        ("stream_fast_responders", LiveResponders, "posts", "report"),
        ("stream_latest_profiles", LatestProfiles, "user_changes", "profiles"),
        ("stream_change_windows", ChangeWindows, "post_changes", "hours"),
        ("stream_unanswered_alerts", UnansweredAlerts, "posts", "alerts"),
        ("stream_answer_sessions", AnswerSessions, "posts", "sessions"),
    ],
)
def test_failures_before_and_after_write_do_not_affect_results(
    spark, messy_site, tmp_path, name, job_class, source, table
):
    records = pq.read_table(table_path(messy_site, source)).to_pylist()
    static_tables = (
        [read_table(spark, messy_site, "users")] if job_class is LiveResponders else []
    )
    job = job_class(spark, str(tmp_path / "job"), *static_tables)
    landing = LandingFolder(spark, tmp_path, source)
    job.catch_up(landing.add(records[0::3]), state_partitions=2)
    stream = landing.add(records[1::3])
    for after_write in (False, True):
        with stopped_at(table, after_write):
            job.catch_up(stream)
    result_df = job.catch_up(landing.add(records[2::3]))
    assert_same_rows(
        rows(result_df), to_tuples(run_sql(messy_site, sql_definitions()[name]))
    )


def test_pairs_match_in_either_arrival_order_across_restarts(spark, tmp_path):
    job = PairFeed(spark, str(tmp_path / "job"))
    landing = LandingFolder(spark, tmp_path, "posts")

    def run_batch(*posts):
        return sorted(
            rows(job.catch_up(landing.add(posts), 2), "question_id", "delay_seconds")
        )

    assert run_batch(question(1, 0, accepted=2), answer(4, 900 * DAY, owner=7)) == []
    assert run_batch(answer(2, 19, owner=7), question(3, 0, accepted=4)) == [
        (1, 19),
        (3, 900 * DAY),
    ]
    assert run_batch(question(1, 0, accepted=2)) == [(1, 19), (1, 19), (3, 900 * DAY)]


def test_replay_after_partial_batch_failure_does_not_duplicate_pairs(spark, tmp_path):
    job = PairFeed(spark, str(tmp_path / "job"))
    landing = LandingFolder(spark, tmp_path, "posts")
    job.catch_up(landing.add([question(1, 0, accepted=2)]))
    stream = landing.add([answer(2, 60, 7)])
    original_append = job.pairs.append

    def fail_after_write(version, pairs_df):
        original_append(version, pairs_df)
        raise RuntimeError("stopped on purpose")

    for failure in (RuntimeError("stopped on purpose"), fail_after_write):
        with mock.patch.object(job.pairs, "append", side_effect=failure):
            with pytest.raises(Exception, match="stopped on purpose"):
                job.catch_up(stream)
    assert rows(job.catch_up(stream), "question_id", "delay_seconds") == [(1, 60)]


def test_duplicates_are_stored_once_and_still_produce_all_pairs(spark, tmp_path):
    job = PairFeed(spark, str(tmp_path / "job"))
    landing = LandingFolder(spark, tmp_path, "posts")
    pairs_df = job.catch_up(
        landing.add([question(None, 0, 2)] * 500 + [answer(2, 60, 7)] * 501)
    )
    assert job.matcher.seen.read().count() == 2
    assert rows(pairs_df.groupBy("question_id").count()) == [(None, 500 * 501)]


def test_questions_with_skewed_join_key_are_distributed_across_tasks(spark, tmp_path):
    questions = [
        question(n, -n, accepted=0 if n % 3 == 0 else -n) for n in range(1, 60_000)
    ]
    matcher = PairMatcher(spark, str(tmp_path))
    with session_settings(spark, LARGE_DATA_SETTINGS):
        matcher.completed_by(make_df(spark, "posts", questions), 0)
        pairs_df = matcher.completed_by(make_df(spark, "posts", [answer(0, 0, 7)]), 1)
        delays, partition_ids = zip(
            *sorted(rows(pairs_df, "delay_seconds", F.spark_partition_id()))
        )
    files = rows(matcher.seen.batch(0).filter("answer_id = 0"), F.input_file_name())
    assert delays == tuple(range(21, 60_000, 3))
    assert len(set(files)) > 8 and len(set(partition_ids)) > 2


def test_alerts_use_event_time_and_are_retracted_by_late_answers(spark, tmp_path):
    job = UnansweredAlerts(spark, str(tmp_path / "job"))
    landing = LandingFolder(spark, tmp_path, "posts")

    def run_batch(*posts):
        return sorted(
            key for (key,) in rows(job.catch_up(landing.add(posts), 2), "question_id")
        )

    assert run_batch(question(1, 0), question(2, 0), question(3, HOUR)) == []
    assert run_batch({"id": 4, "posttypeid": 5, "creationdate": at(HOUR + 0.001)}) == [
        1,
        2,
    ]
    late_arrivals = [answer(5, HOUR, parent=1), answer(6, HOUR + 0.001, parent=2)]
    assert run_batch(*late_arrivals) == [2]
    assert run_batch(question(1, -1), question(7, -DAY)) == [1, 2, 7]


def test_late_answer_merges_two_sessions(spark, tmp_path):
    job = AnswerSessions(spark, str(tmp_path / "job"))
    landing = LandingFolder(spark, tmp_path, "posts")
    initial_answers = [
        answer(1, 0, 7),
        answer(2, HOUR, 7),
        answer(3, 90 * MINUTE + 0.001, 7),
    ]
    assert job.catch_up(landing.add(initial_answers), 2).count() == 3
    sessions_df = job.catch_up(
        landing.add([answer(4, 30 * MINUTE, 7), initial_answers[0]])
    )
    last_ts = timestamp_at(90 * MINUTE + 0.001)
    assert sorted(rows(sessions_df)) == [
        (7, timestamp_at(0), timestamp_at(HOUR), 3),
        (7, last_ts, last_ts, 1),
    ]


def test_ingest_deduplicates_across_restarts_and_keeps_all_rejected_rows(
    spark, tmp_path
):
    # Both lines are synthetic; the second is deliberately truncated.
    valid_line = f'<row Id="1" PostTypeId="2" CreationDate="{at(0)}" />'
    malformed_line = '<row Id="1" PostTy'
    job = DumpIngest(spark, str(tmp_path / "job"))
    landing = tmp_path / "landing"
    landing.mkdir()
    for name, mtime in (("recent.xml", 900 * DAY), ("much-older.xml", DAY)):
        (landing / name).write_text(
            "\n".join(
                ["<posts>", valid_line, malformed_line, valid_line, malformed_line]
            )
        )
        os.utime(landing / name, (mtime, mtime))
        posts_df = job.catch_up(watch_dump(spark, str(landing)), 2)
    assert rows(posts_df) == [(1, 2, None, None, timestamp_at(0))]
    assert rows(job.rejects()) == [(malformed_line,)] * 4
