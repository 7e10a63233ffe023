"""Time-to-first-answer metrics that account for unanswered questions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerpace.functions.means import weighted_count
from answerpace.functions.times import MILLIS_PER_MINUTE, utc_date
from answerpace.operators.ordering import integer_band, with_running_total
from answerpace.operators.threads import dated_posts, thread_times

# Ten minutes, an hour, a day, a week and thirty days.
HORIZONS_MINUTES = (10, 60, 1_440, 10_080, 43_200)


def unanswered_backlog(posts: DataFrame) -> DataFrame:
    """Count questions opened, first answered and still unanswered for every UTC day."""
    open_date = utc_date("asked_ts")
    close_date = F.when(
        F.isnotnull("answered_ts"), F.greatest(open_date, utc_date("answered_ts"))
    )
    daily_counts = (
        _questions(posts)
        .select(F.posexplode(F.array(open_date, close_date)).alias("event", "day"))
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count_if(F.col("event") == 0).alias("opened"),
            F.count_if(F.col("event") == 1).alias("closed"),
        )
    )
    # After aggregation there is at most one row per day, so an unpartitioned window is safe.
    day_window = Window.orderBy("day")
    gap_end_day = F.coalesce(
        F.lead(F.unix_date("day")).over(day_window) - 1, F.unix_date("day")
    )
    has_events = F.col("day_number") == F.unix_date("day")
    return (
        daily_counts.withColumn(
            "backlog", F.sum(F.col("opened") - F.col("closed")).over(day_window)
        )
        .withColumn("until", gap_end_day)
        .withColumn("day_number", F.explode(F.sequence(F.unix_date("day"), "until")))
        .select(
            F.date_from_unix_date("day_number").alias("backlog_day"),
            F.when(has_events, F.col("opened")).otherwise(0).alias("opened"),
            F.when(has_events, F.col("closed")).otherwise(0).alias("closed"),
            "backlog",
        )
    )


def time_to_answer_survival(
    posts: DataFrame, horizons_minutes: Sequence[int] = HORIZONS_MINUTES
) -> DataFrame:
    """Return the Kaplan-Meier probability of remaining unanswered at each horizon, per year asked.

    Unanswered questions are right-censored at the timestamp of the latest post.
    """
    censor_ts = dated_posts(posts).agg(F.max("created_ts")).scalar()
    wait_millis = F.unix_millis(F.coalesce("answered_ts", censor_ts)) - F.unix_millis(
        "asked_ts"
    )
    # Durations beyond the last horizon stay in the risk set throughout, so cap them at one value.
    cap_millis = max(horizons_minutes) * MILLIS_PER_MINUTE + 1
    durations = (
        _questions(posts)
        .withColumn(
            "duration", F.least(F.greatest(wait_millis, F.lit(0)), F.lit(cap_millis))
        )
        .groupBy(F.year(utc_date("asked_ts")).alias("asked_year"), "duration")
        .agg(F.count("*").alias("weight"), F.count("answered_ts").alias("answers"))
    )
    at_risk = F.col("weight_total") - F.col("weight_before")
    hazards = with_running_total(
        durations, ["asked_year"], "duration", integer_band("duration")
    ).withColumn("hazard", F.col("answers") / at_risk)

    within_horizon = (
        F.col("duration") <= F.col("horizon_minutes").cast("long") * MILLIS_PER_MINUTE
    )
    hazard = F.when(within_horizon, F.col("hazard")).otherwise(0.0)
    survival = F.when(F.max(hazard) < 1, F.exp(F.sum(F.log1p(-hazard)))).otherwise(0.0)
    return (
        hazards.withColumn(
            "horizon_minutes", F.explode(F.lit(sorted(set(horizons_minutes))))
        )
        .groupBy("asked_year", "horizon_minutes")
        .agg(
            F.sum("weight").alias("questions"),
            weighted_count(within_horizon, "answers").alias("answered"),
            survival.alias("still_waiting"),
        )
    )


def _questions(posts: DataFrame) -> DataFrame:
    return thread_times(posts).filter(F.col("asked_ts").isNotNull())
