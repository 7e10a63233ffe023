"""Queries that run each streaming job by replaying a full stored table in several batches."""

from pyspark.sql import DataFrame, SparkSession

from answerpace.schemas import PAIRING_ATTRIBUTES, table_schema
from answerpace.sources.files import read_table
from answerpace.streaming.alerts import UnansweredAlerts
from answerpace.streaming.change_feeds import ChangeWindows, LatestProfiles
from answerpace.streaming.ingest import DumpIngest
from answerpace.streaming.landing import replay_dump, replay_table
from answerpace.streaming.pairs import LiveResponders, PairFeed
from answerpace.streaming.sessions import AnswerSessions
from answerpace.workspace import scratch_path

# The jobs never read the text columns, so a replay does not copy them.
_POST_COLUMNS = (*table_schema(PAIRING_ATTRIBUTES).names, "parentid")
_CHANGE_COLUMNS = ("change_id", "changed_at", "received_at", "is_deleted", "id")


def stream_ingest_posts_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest valid, deduplicated posts from dump files.

    Overlapping exports can be added to the landing directory without creating duplicate posts.
    """
    job = DumpIngest(spark, scratch_path(spark, "ingest"))
    return job.catch_up(*replay_dump(spark, data_dir, "posts_dump"))


def stream_accepted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each qualifying question-answer pair as soon as both of its posts have arrived.

    Consumers get each pair exactly once without waiting for a nightly join.
    """
    job = PairFeed(spark, scratch_path(spark, "pairs"))
    return job.catch_up(*replay_table(spark, data_dir, "posts", *_POST_COLUMNS))


def stream_fast_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the fastest-responder report, with one row per user, after every batch of posts.

    The report can back a leaderboard that lags by at most one batch.
    """
    job = LiveResponders(
        spark, scratch_path(spark, "report"), read_table(spark, data_dir, "users")
    )
    return job.catch_up(*replay_table(spark, data_dir, "posts", *_POST_COLUMNS))


def stream_latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest profile of each user after every batch of changes.

    This gives reports up-to-date names and reputations between exports.
    """
    job = LatestProfiles(spark, scratch_path(spark, "profiles"))
    return job.catch_up(*replay_table(spark, data_dir, "user_changes"))


def stream_change_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes, distinct changed posts, deletions and late arrivals per hour.

    A gap or a spike in late changes indicates that downstream tables are stale.
    """
    job = ChangeWindows(spark, scratch_path(spark, "hours"))
    return job.catch_up(
        *replay_table(spark, data_dir, "post_changes", *_CHANGE_COLUMNS)
    )


def stream_unanswered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag questions that were not answered within an hour.

    Responders can then be notified while the asker is still active.
    """
    job = UnansweredAlerts(spark, scratch_path(spark, "alerts"))
    return job.catch_up(*replay_table(spark, data_dir, "posts", *_POST_COLUMNS))


def stream_answer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's answers, starting a new session after a gap of over 30 minutes.

    The sessions show when, and for how long, responders are active.
    """
    job = AnswerSessions(spark, scratch_path(spark, "sessions"))
    return job.catch_up(*replay_table(spark, data_dir, "posts", *_POST_COLUMNS))
