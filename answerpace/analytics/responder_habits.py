"""Responder behavior: delay percentiles, rolling means, first answers and signs of gaming."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answerpace.functions.means import mean_minutes, weighted_count, weighted_total
from answerpace.functions.times import SECONDS_PER_MINUTE, utc_date
from answerpace.operators.joins import join_skewed
from answerpace.operators.pairs import (
    drop_ownerless,
    exceeds_min_delay,
    kept_pairs,
    weighted_pairs,
)
from answerpace.operators.quantiles import quantile, trimmed_mean, value_positions
from answerpace.operators.responders import MIN_ANSWERS, delay_stats
from answerpace.operators.threads import dated_posts, is_answer, is_question
from answerpace.workspace import materialize


def delay_percentiles(posts: DataFrame) -> DataFrame:
    """Return each responder's exact median, p90, 10% trimmed mean and median absolute deviation."""
    keys = ["owneruserid"]
    delays = value_positions(kept_pairs(posts), keys, "delay_seconds")
    delays = materialize(
        delays.filter(F.col("weight_total") >= MIN_ANSWERS), "delay-positions"
    )
    summary = delays.groupBy(keys).agg(
        F.sum("weight").alias("answers_count"),
        quantile("delay_seconds", 0.5).alias("median"),
        quantile("delay_seconds", 0.9).alias("p90"),
        trimmed_mean("delay_seconds", 10).alias("trimmed"),
    )
    # A median of whole seconds ends in .0 or .5, so twice the deviation from it is an integer.
    doubled_deviation = (F.abs(F.col("delay_seconds") - F.col("median")) * 2).cast(
        "long"
    )
    deviations = join_skewed(delays, summary, keys).withColumn(
        "doubled", doubled_deviation
    )
    median_deviations = (
        value_positions(deviations, keys, "doubled")
        .groupBy(keys)
        .agg((quantile("doubled", 0.5) / 2).alias("mad"))
    )
    minute_columns = [
        (F.col(measure) / SECONDS_PER_MINUTE).alias(f"{measure}_minutes")
        for measure in ("median", "p90", "trimmed", "mad")
    ]
    return summary.join(median_deviations, keys).select(
        *keys, "answers_count", *minute_columns
    )


def rolling_delay(posts: DataFrame, window_days: int = 90) -> DataFrame:
    """Return each responder's rolling mean delay for every day they have a qualifying pair.

    Pairs are pre-aggregated by day, so each window partition has at most one row per day.
    """
    day = utc_date("answer_ts").alias("answer_day")
    rolling_window = (
        Window.partitionBy("owneruserid")
        .orderBy(F.unix_date("answer_day"))
        .rangeBetween(1 - window_days, 0)
    )
    window_pairs = F.sum("day_pairs").over(rolling_window)
    return delay_stats(kept_pairs(posts), "owneruserid", day, count="day_pairs").select(
        "owneruserid",
        "answer_day",
        "day_pairs",
        window_pairs.alias("window_pairs"),
        mean_minutes(F.sum("delay_total").over(rolling_window), window_pairs).alias(
            "window_mean"
        ),
    )


def self_accepted_answers(posts: DataFrame) -> DataFrame:
    """Return users with self-accepted answers, and their mean delay with and without them."""
    is_self_answer = F.col("asker_id").eqNullSafe(F.col("owneruserid"))
    above_min_delay = exceeds_min_delay()

    def mean_delay_where(condition: Column) -> Column:
        total = weighted_total(F.when(condition, F.col("delay_seconds")))
        return mean_minutes(total, weighted_count(condition))

    return (
        drop_ownerless(weighted_pairs(posts, "asker_id"))
        .groupBy("owneruserid")
        .agg(
            weighted_count(is_self_answer).alias("own_pairs"),
            weighted_count(is_self_answer & above_min_delay).alias("own_kept"),
            weighted_count(~is_self_answer & above_min_delay).alias("other_kept"),
            mean_delay_where(above_min_delay).alias("mean_with_own"),
            mean_delay_where(~is_self_answer & above_min_delay).alias(
                "mean_without_own"
            ),
        )
        .filter(F.col("own_pairs") > 0)
    )


def mutual_fast_acceptance(posts: DataFrame, max_delay_seconds: int = 300) -> DataFrame:
    """Return user pairs who accepted each other's answers posted within ``max_delay_seconds``."""
    asker = F.col("asker_id")
    responder = F.col("owneruserid")
    return (
        kept_pairs(posts, "asker_id")
        .filter((F.col("delay_seconds") <= max_delay_seconds) & (asker != responder))
        .withColumns(
            {
                "user_a": F.least(asker, responder),
                "user_b": F.greatest(asker, responder),
            }
        )
        .groupBy("user_a", "user_b")
        .agg(
            weighted_count(responder < asker).alias("a_answered"),
            weighted_count(responder > asker).alias("b_answered"),
            mean_minutes(weighted_total("delay_seconds"), F.sum("weight")).alias(
                "mean_time_delta"
            ),
        )
        .filter(F.least("a_answered", "b_answered") > 0)
    )


def first_answer_race(posts: DataFrame) -> DataFrame:
    """Count threads answered per author, plus first and accepted answers in multi-answer threads.

    All answers tied for the earliest timestamp in a thread count as first.
    """
    valid_posts = dated_posts(posts)
    answers = valid_posts.filter(is_answer() & F.col("parentid").isNotNull())
    acceptances = (
        valid_posts.filter(is_question() & F.col("acceptedanswerid").isNotNull())
        .select(F.col("id").alias("parentid"), F.col("acceptedanswerid").alias("id"))
        .distinct()
        .withColumn("is_accepted", F.lit(True))
    )
    author_threads = (
        join_skewed(drop_ownerless(answers), acceptances, ["parentid", "id"], "left")
        .groupBy("parentid", "owneruserid")
        .agg(
            F.min("created_ts").alias("own_first"),
            F.min(F.when(F.col("is_accepted"), F.col("created_ts"))).alias(
                "own_accepted"
            ),
        )
    )
    contested_threads = (
        answers.groupBy("parentid")
        .agg(
            F.min("created_ts").alias("first"),
            (F.min("id") < F.max("id")).alias("is_contested"),
        )
        .filter("is_contested")
    )
    return (
        join_skewed(author_threads, contested_threads, ["parentid"], "left")
        .groupBy("owneruserid")
        .agg(
            F.count("*").alias("answered"),
            F.count("first").alias("contested"),
            F.count_if(F.col("own_first") == F.col("first")).alias("came_first"),
            F.count_if(F.col("is_contested") & F.isnotnull("own_accepted")).alias(
                "accepted"
            ),
            F.count_if(F.col("own_accepted") == F.col("first")).alias(
                "first_and_accepted"
            ),
        )
    )
