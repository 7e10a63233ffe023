"""Measure how each filter rule and threshold affects the report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answerpace.functions.means import (
    exact_mean,
    mean_minutes,
    weighted_count,
    weighted_total,
)
from answerpace.operators.cleaning import union_by_name
from answerpace.operators.pairs import (
    MIN_DELAY_MINUTES,
    PRECISIONS,
    drop_ownerless,
    exceeds_min_delay,
    pairing_key,
    weighted_pairs,
)
from answerpace.operators.responders import MIN_ANSWERS
from answerpace.operators.threads import is_question
from answerpace.operators.users import filter_known_users

# Possible outcomes for a question, in the order the report's rules are applied.
DROP_REASONS = (
    "not_accepted",
    "answer_missing",
    "bad_date",
    "too_fast",
    "no_owner",
    "too_few",
    "unknown_user",
    "reported",
)


def drop_reasons(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Count cases (pairs or unpaired questions) by the first rule that filters them out."""
    pair_reason = (
        F.when(F.col("answer_id").isNull(), "answer_missing")
        .when(F.col("time_delta").isNull(), "bad_date")
        .when(~exceeds_min_delay(), "too_fast")
        .when(F.col("owneruserid").isNull(), "no_owner")
    )
    # Count questions with no accepted answer separately to avoid skew on the null join key.
    unaccepted = posts.filter(is_question() & F.isnull("acceptedanswerid")).select(
        F.lit("not_accepted").alias("reason"), F.lit(1).alias("cases")
    )
    grouped_counts = (
        weighted_pairs(posts.filter(pairing_key().isNotNull()), how="left")
        .withColumn("reason", pair_reason)
        .groupBy(
            "reason",
            F.when(F.isnull("reason"), F.col("owneruserid")).alias("responder"),
        )
        .agg(F.sum("weight").alias("cases"))
    )
    responder_reason = (
        F.when(F.col("cases") < MIN_ANSWERS, "too_few")
        .when(F.col("id").isNull(), "unknown_user")
        .otherwise("reported")
    )
    counts = grouped_counts.join(
        users.select("id").distinct(), F.col("responder") == F.col("id"), "left"
    ).select(F.coalesce("reason", responder_reason).alias("reason"), "cases")
    zeros = posts.sparkSession.range(1).select(
        F.explode(F.lit(list(DROP_REASONS))).alias("reason"), F.lit(0).alias("cases")
    )
    totals = (
        union_by_name(unaccepted, counts, zeros)
        .groupBy("reason")
        .agg(F.sum("cases").alias("cases"))
    )
    total_cases = F.sum("cases").over(Window.partitionBy())
    return totals.withColumn("case_share", F.try_divide("cases", total_cases))


def precision_differences(posts: DataFrame) -> DataFrame:
    """Compare each responder's pair count and mean delay at second and millisecond precision.

    Truncating both timestamps to seconds can reduce a delay just above the minimum to exactly the
    minimum, so precision affects which responders qualify as well as their means.
    """

    def build_aggregates(precision: str, suffix: str) -> list[Column]:
        unit = PRECISIONS[precision]
        above_min = F.col(unit.column) / unit.per_minute > MIN_DELAY_MINUTES
        count = weighted_count(above_min)
        total = weighted_total(F.when(above_min, F.col(unit.column)))
        mean = mean_minutes(total, count, unit.per_minute)
        return [count.alias(f"count_{suffix}"), mean.alias(f"mean_by_{suffix}")]

    count_columns = ["count_seconds", "count_millis"]
    return (
        drop_ownerless(weighted_pairs(posts))
        .groupBy("owneruserid")
        .agg(
            *build_aggregates("second", "seconds"),
            *build_aggregates("millisecond", "millis"),
        )
        .filter(F.greatest(*count_columns) >= MIN_ANSWERS)
        .select("owneruserid", *count_columns, "mean_by_seconds", "mean_by_millis")
        .withColumn("in_both", F.least(*count_columns) >= MIN_ANSWERS)
    )


def threshold_sweep(
    posts: DataFrame,
    users: DataFrame,
    min_delays_seconds: Sequence[int] = (0, 18, 60, 300, 3600),
    min_answers: Sequence[int] = (1, 2, 5, 10),
) -> DataFrame:
    """Return the report size and fastest responder for each minimum delay and count combination.

    Pairs are scanned once. Only the per-user aggregates are expanded for each combination.
    """
    delay = F.col("delay_seconds")
    threshold_aggregates = [
        F.struct(
            F.lit(min_delay).alias("floor_seconds"),
            weighted_count(delay > min_delay).alias("pairs"),
            weighted_total(F.when(delay > min_delay, delay)).alias("delay_total"),
        )
        for min_delay in dict.fromkeys(min_delays_seconds)
    ]
    count_thresholds = F.explode(F.lit(list(dict.fromkeys(min_answers))))
    owner_totals = (
        drop_ownerless(weighted_pairs(posts))
        .groupBy("owneruserid")
        .agg(F.array(*threshold_aggregates).alias("floors"))
    )
    qualified = (
        filter_known_users(owner_totals, users)
        .select("owneruserid", F.inline("floors"))
        .withColumn("min_answers", count_thresholds)
        .filter(F.col("pairs") >= F.greatest("min_answers", F.lit(1)))
    )
    threshold_grid = (
        posts.sparkSession.range(1)
        .select(F.explode(F.lit(list(min_delays_seconds))).alias("floor_seconds"))
        .withColumn("min_answers", count_thresholds)
    )
    ranking_key = F.struct(
        exact_mean("delay_total", "pairs").alias("speed"),
        "owneruserid",
        mean_minutes("delay_total", "pairs").alias("mean"),
    )
    fastest = F.min(F.when(F.col("owneruserid").isNotNull(), ranking_key))
    return (
        union_by_name(qualified, threshold_grid)
        .groupBy("floor_seconds", "min_answers")
        .agg(
            F.count("owneruserid").alias("responders"),
            F.coalesce(F.sum("pairs"), F.lit(0)).alias("pair_count"),
            fastest["owneruserid"].alias("fastest_user_id"),
            fastest["mean"].alias("fastest_mean"),
        )
    )
