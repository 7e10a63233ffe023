"""Maintenance jobs that run on the tables and change feeds in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.maintenance import monthly_totals
from answerpace.maintenance.batches import split_by_arrival_time
from answerpace.maintenance.live_report import IncrementalReport
from answerpace.maintenance.merged_posts import MergedPosts
from answerpace.maintenance.profile_history import ProfileHistory
from answerpace.sources.files import read_table, read_tables
from answerpace.workspace import scratch_path


def merge_post_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the posts table batch by batch and return the result.

    The latest change to a post wins regardless of arrival order, so retries are idempotent.
    """
    posts, changes = read_tables(spark, data_dir, "posts", "post_changes")
    merged = MergedPosts(spark, scratch_path(spark, "posts"))
    merged.create(posts)
    for batch in split_by_arrival_time(changes):
        merged.merge(batch)
    return merged.read()


def fast_responders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored report incrementally with each batch of post changes and return it.

    Pairs are recomputed only for the threads affected by a batch.
    """
    posts, changes, users = read_tables(
        spark, data_dir, "posts", "post_changes", "users"
    )
    report = IncrementalReport(spark, scratch_path(spark, "report"), users)
    report.create(posts)
    for batch in split_by_arrival_time(changes):
        report.apply(batch)
    return report.read().drop("displayname")


def refresh_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and running totals per responder from a table partitioned by month.

    After the initial write, only the latest month is recomputed, as in a daily refresh.
    """
    posts = read_table(spark, data_dir, "posts")
    path = scratch_path(spark, "monthly-totals")
    monthly_totals.write_monthly_totals(posts, path)
    latest_month = (
        monthly_totals.read_monthly_totals(spark, path)
        .agg(F.max("answer_month"))
        .first()[0]
    )
    if latest_month:
        monthly_totals.refresh_month(posts, path, latest_month)
    return monthly_totals.totals_to_date(
        monthly_totals.read_monthly_totals(spark, path)
    )


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered versions of each profile with their validity intervals.

    The users table holds only the current state; this history supports point-in-time lookups.
    """
    history = ProfileHistory(spark, scratch_path(spark, "profile-history"))
    for batch in split_by_arrival_time(read_table(spark, data_dir, "user_changes")):
        history.merge(batch)
    return history.read()
