"""Operators on the users table, whose ids may be null or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_users(users: DataFrame) -> DataFrame:
    """Select the report's profile columns: ``user_id, displayname, reputation``."""
    return users.select(F.col("id").alias("user_id"), "displayname", "reputation")


def deduplicate_users(users: DataFrame) -> DataFrame:
    """Return one row per ``user_id`` with its max ``displayname`` and row count (``user_rows``)."""
    return (
        users.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("user_id"))
        .agg(F.max("displayname").alias("displayname"), F.count("*").alias("user_rows"))
    )


def pick_display_name(users: DataFrame) -> DataFrame:
    """Return one display name per user id, taking the maximum by code point for determinism."""
    return deduplicate_users(users).select("user_id", "displayname")


def filter_known_users(stats: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose ``owneruserid`` exists in ``users``. Duplicate users cause no fan-out."""
    user_ids = users.select(F.col("id").alias("owneruserid")).distinct()
    return stats.join(user_ids, "owneruserid", "left_semi")
