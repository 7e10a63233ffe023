"""Quarantine and repair invalid rows, and measure the impact on the report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerpace.functions.times import parse_timestamp, repair_date
from answerpace.operators.cleaning import date_status, skip_bad_timestamps
from answerpace.operators.ordering import latest_per_key
from answerpace.operators.users import filter_known_users
from answerpace.plans.report import responder_stats
from answerpace.sources.files import write_splits
from answerpace.workspace import materialize


def store_by_date_status(posts: DataFrame, path: str) -> list[DataFrame]:
    """Write posts with valid and invalid creation dates to separate tables in a single pass.

    Both tables keep all input columns and add ``created_ts`` and ``date_status``.
    """
    validated = posts.withColumns(
        {
            "created_ts": parse_timestamp("creationdate"),
            "date_status": date_status(["creationdate"]),
        }
    )
    split_name = F.when(F.col("date_status") == "usable", "usable").otherwise(
        "rejected"
    )
    return write_splits(validated, path, split_name, ["usable", "rejected"])


def repair_rejects(posts: DataFrame) -> DataFrame:
    """Return posts with an invalid creation date, adding ``repaired`` (null if not repairable)."""
    _, rejects = skip_bad_timestamps(posts, ["creationdate"])
    return rejects.withColumn("repaired", repair_date("creationdate"))


def clean_posts(posts: DataFrame) -> DataFrame:
    """Select the columns needed for pairing, repair dates and deduplicate by post id.

    The most recently active row is kept for each id, with ties broken by the other columns.
    Rows with a null id cannot be deduplicated and are dropped.
    """
    columns = ["posttypeid", "acceptedanswerid", "creationdate", "owneruserid"]
    repaired_posts = (
        posts.filter(F.col("id").isNotNull())
        .withColumn("creationdate", repair_date("creationdate"))
        .select("id", parse_timestamp("lastactivitydate").alias("active_ts"), *columns)
    )
    return latest_per_key(repaired_posts, ["id"], ["active_ts", *columns]).drop(
        "active_ts"
    )


def cleaning_effect(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Return responders whose statistics are affected by duplicate rows or malformed dates.

    Each row has the count and mean from the raw posts and from :func:`clean_posts`. A side's
    columns are null if the responder does not appear on that side.
    """

    def get_prefixed_stats(df: DataFrame, prefix: str) -> DataFrame:
        stats = responder_stats(df).select(
            "owneruserid", "answers_count", "mean_time_delta"
        )
        return stats.toDF("owneruserid", f"{prefix}_count", f"{prefix}_mean")

    cleaned_posts = materialize(clean_posts(posts), "clean-posts")
    comparison = get_prefixed_stats(posts, "raw").join(
        get_prefixed_stats(cleaned_posts, "clean"), "owneruserid", "full"
    )
    is_unchanged = F.equal_null("raw_count", "clean_count") & F.equal_null(
        "raw_mean", "clean_mean"
    )
    return filter_known_users(comparison.filter(~is_unchanged), users)
