"""Answer delay by user profile attribute: reputation, sign-up month and location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerpace.functions.means import (
    TOTAL_TYPE,
    exact_mean,
    weighted_count,
    weighted_total,
)
from answerpace.functions.times import parse_timestamp, utc_month
from answerpace.maintenance.profile_history import deduplicate_changes
from answerpace.operators.cleaning import union_by_name
from answerpace.operators.joins import join_as_of
from answerpace.operators.ordering import with_rank
from answerpace.operators.pairs import kept_pairs
from answerpace.operators.responders import (
    delay_stats,
    having_min_answers,
    roll_up_stats,
    mean_delay_sort_key,
)
from answerpace.workspace import materialize

CORRELATED_MEASURES = ("reputation", "answers_count", "mean_score")


def delay_by_reputation_then(posts: DataFrame, user_changes: DataFrame) -> DataFrame:
    """Aggregate delays by the responder's reputation as of the answer, in power-of-ten bands.

    Answers with no recorded reputation, or a reputation below 1, fall into band 0.
    """
    reputations = deduplicate_changes(user_changes).select(
        F.col("user_id").alias("owneruserid"), "changed_at", "reputation"
    )
    answers = materialize(
        delay_stats(kept_pairs(posts), "owneruserid", "answer_ts"), "answers"
    )
    reputation = F.col("reputation")
    power_of_ten = F.rpad(F.lit("1"), F.length(reputation.cast("string")), "0").cast(
        "long"
    )
    band = F.when(reputation >= 1, power_of_ten).otherwise(0).alias("reputation_band")
    per_responder = (
        join_as_of(answers, reputations, "owneruserid", "answer_ts", "changed_at")
        .groupBy(band, "owneruserid")
        .agg(*[F.sum(name).alias(name) for name in ("delay_total", "answers_count")])
    )
    return roll_up_stats(per_responder, "reputation_band").select(
        "reputation_band", "pair_count", "responders", "mean_time_delta"
    )


def delay_by_location(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate delays by trimmed, lowercased responder location (empty string if missing)."""
    location = F.coalesce(F.max(F.lower(F.trim("location"))), F.lit(""))
    locations = users.groupBy(F.col("id").alias("owneruserid")).agg(
        location.alias("place_name")
    )
    per_responder = delay_stats(kept_pairs(posts), "owneruserid").join(
        locations, "owneruserid"
    )
    return roll_up_stats(per_responder, "place_name")


def cohort_retention(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Return accepted-answer retention and mean delay by sign-up month and months since sign-up."""
    user_cohorts = (
        users.groupBy(F.col("id").alias("owneruserid"))
        .agg(utc_month(F.min(parse_timestamp("creationdate"))).alias("cohort_month"))
        .dropna()
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    answer_month = F.col("answer_month")
    cohort_month = F.col("cohort_month")
    months_since = (
        (F.year(answer_month) - F.year(cohort_month)) * 12
        + F.month(answer_month)
        - F.month(cohort_month)
    )
    activity = (
        delay_stats(
            kept_pairs(posts),
            "owneruserid",
            utc_month("answer_ts").alias("answer_month"),
        )
        .join(user_cohorts, "owneruserid")
        .withColumn("months_since", months_since)
    )
    return (
        roll_up_stats(activity, "cohort_month", "months_since")
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "responders",
            (F.col("responders") / F.col("cohort_size")).alias("active_share"),
            "mean_time_delta",
        )
    )


def speed_correlations(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Compute Spearman correlations of mean delay with reputation, answer count and mean score.

    A responder with a null measure is excluded from both rankings for that correlation (pairwise
    deletion). All six rankings are computed in one pass.
    """
    observations = (
        materialize(_responder_metrics(posts, users), "measures")
        .unpivot(
            ["owneruserid", "speed"], list(CORRELATED_MEASURES), "measure", "value"
        )
        .filter(F.col("value.whole").isNotNull())
        .unpivot(["owneruserid", "measure"], ["speed", "value"], "axis", "coordinate")
    )
    average_rank = F.col("rank") + (F.col("ties") - 1) / 2
    ranks = (
        with_rank(observations, F.col("coordinate"), ["measure", "axis"])
        .groupBy("measure", "owneruserid")
        .agg(
            F.max(F.when(F.col("axis") == "speed", average_rank)).alias("x"),
            F.max(F.when(F.col("axis") == "value", average_rank)).alias("y"),
        )
    )
    all_measures = posts.sparkSession.range(1).select(
        F.explode(F.lit(list(CORRELATED_MEASURES))).alias("measure")
    )
    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.sqrt(F.var_pop("x") * F.var_pop("y"))
    )
    return (
        union_by_name(ranks, all_measures)
        .groupBy("measure")
        .agg(
            F.count("owneruserid").alias("responders"),
            correlation.alias("rank_correlation"),
        )
    )


def _responder_metrics(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Return each eligible responder's mean delay and measures as ``exact_mean`` sort keys."""
    totals = (
        kept_pairs(posts, "answer_score")
        .groupBy("owneruserid")
        .agg(
            weighted_total("delay_seconds").alias("delay_total"),
            F.sum("weight").alias("answers_count"),
            weighted_total("answer_score").alias("score_total"),
            F.nullifzero(weighted_count(F.isnotnull("answer_score"))).alias("scored"),
        )
    )
    reputations = users.groupBy(F.col("id").alias("owneruserid")).agg(
        F.max("reputation").alias("reputation")
    )
    integer_measures = [
        exact_mean(F.col(name).cast(TOTAL_TYPE), F.lit(1)).alias(name)
        for name in ("reputation", "answers_count")
    ]
    return (
        having_min_answers(totals)
        .join(reputations, "owneruserid")
        .select(
            "owneruserid",
            mean_delay_sort_key().alias("speed"),
            *integer_measures,
            exact_mean("score_total", "scored").alias("mean_score"),
        )
    )
