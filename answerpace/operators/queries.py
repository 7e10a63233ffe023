"""Standalone queries that run each report step on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from answerpace.operators import cleaning, pairs, responders, threads, users
from answerpace.sources.dumps import parse_rows
from answerpace.sources.files import read_table, stage_compressed
from answerpace.workspace import scratch_path


def project_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id, display name and reputation from the users table."""
    return users.project_users(read_table(spark, data_dir, "users"))


def select_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every question with its accepted answer id and timestamp."""
    return pairs.select_questions(read_table(spark, data_dir, "posts"))


def select_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every answer with its timestamp and author."""
    return pairs.select_answers(read_table(spark, data_dir, "posts"))


def drop_blank_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users dump rows with a non-blank id, keeping the id as a raw string."""
    rows = parse_rows(read_table(spark, data_dir, "users_dump"), {"Id": StringType()})
    return cleaning.drop_blank_keys(rows, "id")


def join_accepted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each question row to every answer row matching its accepted answer id."""
    return pairs.accepted_pairs(read_table(spark, data_dir, "posts"))


def filter_min_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs whose delay exceeds the minimum."""
    return pairs.filter_min_delay(join_accepted_answers(spark, data_dir))


def drop_ownerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs whose answer has an author."""
    return pairs.drop_ownerless(join_accepted_answers(spark, data_dir))


def mean_delay_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each responder's mean delay in minutes over their kept pairs."""
    return responders.mean_delay_by_owner(
        pairs.kept_pairs(read_table(spark, data_dir, "posts"))
    )


def count_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the kept pairs for each responder."""
    return responders.count_by_owner(
        pairs.kept_pairs(read_table(spark, data_dir, "posts"))
    )


def having_min_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay and pair count for responders with more than one kept pair."""
    kept_pairs = pairs.kept_pairs(read_table(spark, data_dir, "posts"))
    stats = responders.delay_stats(kept_pairs, "owneruserid").drop("delay_total")
    return responders.having_min_answers(stats)


def join_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join profiles to the aggregated stats of responders with more than one kept pair."""
    stats = having_min_answers(spark, data_dir)
    return responders.join_user_profile(stats, read_table(spark, data_dir, "users"))


def join_then_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by responder at millisecond precision, counting each pair once per users row."""
    kept_pairs = pairs.kept_pairs(
        read_table(spark, data_dir, "posts"), precision="millisecond"
    )
    return responders.join_then_aggregate(
        kept_pairs, read_table(spark, data_dir, "users"), "millisecond"
    )


def pick_display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one display name per user id, deterministically.

    Joining to the result cannot fan out rows, even if the users table has duplicate ids.
    """
    return users.pick_display_name(read_table(spark, data_dir, "users"))


def sort_by_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responders with more than one kept pair, fastest first."""
    return responders.sort_by_mean_delay(having_min_answers(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 fastest responders with more than one kept pair, without a full sort."""
    return responders.top_k(having_min_answers(spark, data_dir))


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the delays of kept pairs (tag P) and profiles (tag U), with a shared user id column.

    This passes both to a single-input consumer without joining them or dropping unmatched rows.
    """
    all_pairs = pairs.accepted_pairs(
        read_table(spark, data_dir, "posts"), "millisecond"
    )
    kept_pairs = pairs.drop_ownerless(pairs.filter_min_delay(all_pairs))
    return cleaning.tagged_union(
        {
            "P": kept_pairs.select(F.col("owneruserid").alias("user_id"), "delay_ms"),
            "U": project_users(spark, data_dir)
            .drop("reputation")
            .dropna(subset="user_id"),
        }
    )


def sample_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of threads by hash and stage their posts with all columns.

    Sampling whole threads preserves pairs, so report changes can be tested on the sample first.
    """
    sample = threads.sample_threads(read_table(spark, data_dir, "posts"))
    return stage_compressed(sample, scratch_path(spark, "posts.parquet")).select(
        "thread_id",
        "id",
        "posttypeid",
        "acceptedanswerid",
        "creationdate",
        "owneruserid",
    )
