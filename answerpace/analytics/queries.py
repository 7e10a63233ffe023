"""Entry points that run each analysis on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from answerpace.analytics import (
    acceptances,
    delay_patterns,
    estimates,
    leaderboards,
    profiles,
    responder_habits,
    tags,
    waiting,
)
from answerpace.sources.files import read_table, read_tables, stage_compressed
from answerpace.workspace import scratch_path


def responder_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible responder's rank and the share of the others who are slower.

    The ranking is not limited to the top responders, so it can be shown on any profile page.
    """
    return leaderboards.responder_standing(
        *read_tables(spark, data_dir, "posts", "users")
    )


def fastest_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 fastest responders per tag.

    Response times are more comparable among users who answer the same kind of question.
    """
    return leaderboards.fastest_by_tag(read_table(spark, data_dir, "posts"))


def monthly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 fastest responders per month, with their rank in the previous month.

    Monthly rankings let new users compete without being outweighed by years of history.
    """
    return leaderboards.monthly_leaderboard(read_table(spark, data_dir, "posts"))


def responder_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, p90, trimmed mean and median absolute deviation of delay per responder.

    Unlike the mean, these are robust to outliers such as a single answer to an old question.
    """
    return responder_habits.delay_percentiles(read_table(spark, data_dir, "posts"))


def responder_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each responder's 90-day rolling mean delay for every day they answered.

    Shows which responders are getting faster or slower.
    """
    return responder_habits.rolling_delay(read_table(spark, data_dir, "posts"))


def self_accepted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with self-accepted answers, and their mean delay with and without them.

    Users control the timing of self-answers, and the minimum delay filters out only some of them.
    """
    return responder_habits.self_accepted_answers(read_table(spark, data_dir, "posts"))


def mutual_fast_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of users who accepted each other's answers posted within five minutes.

    Reciprocal acceptance is an easy way to game the ranking and warrants moderator review.
    """
    return responder_habits.mutual_fast_acceptance(read_table(spark, data_dir, "posts"))


def first_answer_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each author's answered threads, contested threads, first answers and acceptances.

    Shows whether answering first leads to acceptance.
    """
    return responder_habits.first_answer_race(read_table(spark, data_dir, "posts"))


def responder_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active share and mean delay by sign-up month and months since sign-up.

    Shows whether the site retains new responders.
    """
    return profiles.cohort_retention(*read_tables(spark, data_dir, "posts", "users"))


def speed_reputation_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rank correlations of mean delay with reputation, answer count and answer score.

    Shows whether response time adds information beyond the site's other metrics.
    """
    return profiles.speed_correlations(*read_tables(spark, data_dir, "posts", "users"))


def delay_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responder count, pair count and mean delay per trimmed, lowercased profile location.

    Shows where the site's fast responders are located.
    """
    return profiles.delay_by_location(*read_tables(spark, data_dir, "posts", "users"))


def delay_by_reputation_then(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean delay by the responder's reputation as of the answer, in power-of-ten bands.

    Current reputation would bias the result because it was partly earned from the same answers.
    """
    posts, user_changes = read_tables(spark, data_dir, "posts", "user_changes")
    return profiles.delay_by_reputation_then(posts, user_changes)


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs in power-of-two delay buckets, with no minimum delay applied.

    Shows what the minimum delay excludes and how long the tail is.
    """
    return delay_patterns.delay_histogram(read_table(spark, data_dir, "posts"))


def delay_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pair and responder counts and mean and median delay by day, month, year and overall.

    Medians and distinct counts are non-additive, so each grain is computed here.
    """
    return delay_patterns.calendar_rollup(read_table(spark, data_dir, "posts"))


def delay_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median delay and share answered within an hour, for all 168 hours of the week.

    Shows the best times to ask and when few responders are available.
    """
    return delay_patterns.delay_by_weekday_hour(read_table(spark, data_dir, "posts"))


def tag_response_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return question, pair and responder counts, median delay and top responder share per tag.

    Identifies tags that are underserved or depend on a single responder.
    """
    return tags.tag_response_summary(read_table(spark, data_dir, "posts"))


def tag_pair_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay per co-occurring tag pair and its ratio to the slower tag's mean.

    A high ratio indicates a combination that is underserved by experts in either tag.
    """
    return tags.tag_pair_delays(read_table(spark, data_dir, "posts"))


def unanswered_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of questions opened, first answered and still unanswered.

    A steadily growing backlog means that responders are not keeping up.
    """
    return waiting.unanswered_backlog(read_table(spark, data_dir, "posts"))


def time_to_answer_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Kaplan-Meier estimates of the unanswered share at five horizons, per year asked.

    Averaging only answered questions understates wait times because it omits those still open.
    """
    return waiting.time_to_answer_survival(read_table(spark, data_dir, "posts"))


def acceptance_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every acceptance in the change log with its timestamp, staged as Parquet.

    Separates time to answer from time to accept.
    """
    accepted = acceptances.acceptance_times(
        *read_tables(spark, data_dir, "posts", "post_changes")
    )
    return stage_compressed(accepted, scratch_path(spark, "acceptances"))


def acceptance_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count acceptances given, withdrawn, or moved to a slower or faster answer.

    Frequent moves to slower answers suggest that fast answers are accepted but later superseded.
    """
    return acceptances.acceptance_churn(
        *read_tables(spark, data_dir, "posts", "post_changes")
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 delay per tag.

    Sketches avoid sorting the delays, which suits a frequently refreshed metric.
    """
    return estimates.tag_delay_quantiles(read_table(spark, data_dir, "posts"))


def approx_frequent_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return authors of at least 0.1 percent of all answers, with approximate counts.

    These are the hot keys of any job that groups by author.
    """
    return estimates.frequent_responders(read_table(spark, data_dir, "posts"))


def approx_distinct_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct responder counts.

    The monthly sketches are saved and mergeable, so no window requires rescanning the posts.
    """
    sketches = estimates.monthly_responder_sketches(
        read_table(spark, data_dir, "posts")
    )
    staged_sketches = stage_compressed(
        sketches, scratch_path(spark, "monthly-sketches")
    )
    return estimates.distinct_responders(staged_sketches)
