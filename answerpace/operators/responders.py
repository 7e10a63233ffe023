"""Aggregate weighted or unweighted question-answer pairs into per-responder statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.functions.columns import ColumnOrName
from answerpace.functions.means import exact_mean, mean_minutes, weighted_total
from answerpace.operators.joins import join_skewed
from answerpace.operators.pairs import PRECISIONS
from answerpace.operators.users import deduplicate_users, project_users

# A single accepted answer is too small a sample to measure a responder's speed.
MIN_ANSWERS = 2


def delay_stats(
    pairs: DataFrame,
    *keys: ColumnOrName,
    count: str = "answers_count",
    precision: str = "second"
) -> DataFrame:
    """Compute the exact ``delay_total``, pair count and ``mean_time_delta`` per ``keys``."""
    unit = PRECISIONS[precision]
    weight = F.col("weight") if "weight" in pairs.columns else F.lit(1)
    return (
        pairs.filter(F.col(unit.column).isNotNull())
        .groupBy(*keys)
        .agg(
            weighted_total(unit.column, weight).alias("delay_total"),
            F.sum(weight).alias(count),
        )
        .withColumn(
            "mean_time_delta", mean_minutes("delay_total", count, unit.per_minute)
        )
    )


def roll_up_stats(stats: DataFrame, *keys: str) -> DataFrame:
    """Roll up :func:`delay_stats` grouped by responder and ``keys`` to one row per ``keys``."""
    pair_count = F.sum("answers_count")
    return stats.groupBy(*keys).agg(
        F.count("*").alias("responders"),
        pair_count.alias("pair_count"),
        mean_minutes(F.sum("delay_total"), pair_count).alias("mean_time_delta"),
    )


def mean_delay_sort_key() -> Column:
    """Return the exact mean delay of a :func:`delay_stats` row for use as a sort key."""
    return exact_mean("delay_total", "answers_count")


def mean_delay_by_owner(pairs: DataFrame, precision: str = "second") -> DataFrame:
    """Compute the mean delay in minutes for each owner."""
    stats = delay_stats(pairs, "owneruserid", precision=precision)
    return stats.select("owneruserid", "mean_time_delta")


def count_by_owner(pairs: DataFrame) -> DataFrame:
    """Count pairs with a non-null delay per owner. An answer accepted twice counts twice."""
    return delay_stats(pairs, "owneruserid").select("owneruserid", "answers_count")


def having_min_answers(stats: DataFrame, min_answers: int = MIN_ANSWERS) -> DataFrame:
    """Keep rows whose ``answers_count`` is at least ``min_answers``."""
    return stats.filter(F.col("answers_count") >= min_answers)


def join_user_profile(stats: DataFrame, users: DataFrame) -> DataFrame:
    """Join aggregated stats to profiles. Unknown users are dropped and duplicate users fan out."""
    profiles = project_users(users).filter(F.col("user_id").isNotNull())
    return join_skewed(
        stats, profiles.withColumn("owneruserid", F.col("user_id")), ["owneruserid"]
    )


def join_then_aggregate(
    pairs: DataFrame, users: DataFrame, precision: str = "second"
) -> DataFrame:
    """Return one row per user id, equivalent to joining pairs to users and then aggregating.

    Duplicate users therefore multiply ``answers_count`` without changing the mean. Both sides
    are pre-aggregated and their counts multiplied, which avoids the join fan-out.
    """
    stats = delay_stats(
        pairs, F.col("owneruserid").alias("user_id"), precision=precision
    )
    return stats.join(deduplicate_users(users), "user_id").select(
        "mean_time_delta",
        "user_id",
        "displayname",
        (F.col("answers_count") * F.col("user_rows")).alias("answers_count"),
    )


def sort_by_mean_delay(report: DataFrame) -> DataFrame:
    """Sort a report by ascending mean delay, breaking ties by user id and then profile columns."""
    user_id_column = "user_id" if "user_id" in report.columns else "owneruserid"
    profile_columns = [
        column for column in ("displayname", "reputation") if column in report.columns
    ]
    return report.orderBy("mean_time_delta", user_id_column, *profile_columns)


def top_k(report: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` rows with the lowest mean delay, without a full sort."""
    return sort_by_mean_delay(report).limit(k)
