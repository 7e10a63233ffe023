"""Monthly aggregates per responder, used to compute the report as of any month end."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerpace.functions.means import TOTAL_TYPE, mean_minutes
from answerpace.functions.times import utc_month
from answerpace.operators.pairs import kept_pairs
from answerpace.operators.responders import MIN_ANSWERS, delay_stats, having_min_answers
from answerpace.operators.threads import is_question
from answerpace.sources.files import sink_overwrite, sink_partitioned

_SCHEMA = f"owneruserid bigint, delay_total {TOTAL_TYPE}, pair_count bigint, answer_month date"


def write_monthly_totals(posts: DataFrame, path: str) -> None:
    """Rebuild the monthly totals table, partitioned by ``answer_month``."""
    sink_partitioned(
        _monthly_totals(posts).hint("rebalance", "answer_month"), path, "answer_month"
    )


def refresh_month(posts: DataFrame, path: str, month: datetime.date) -> None:
    """Recompute one month's totals from its answers and overwrite only that partition.

    The partition path is written directly, so it is cleared even if the month has no pairs left.
    """
    month_start = month.replace(day=1).isoformat()
    in_month = F.col("creationdate").startswith(month_start.removesuffix("01"))
    totals = _monthly_totals(posts.filter(is_question() | in_month))
    sink_overwrite(totals.drop("answer_month"), f"{path}/answer_month={month_start}")


def read_monthly_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored ``delay_total`` and ``pair_count`` per responder and ``answer_month``."""
    return spark.read.schema(_SCHEMA).parquet(path)


def totals_to_date(totals: DataFrame) -> DataFrame:
    """Return each responder's monthly totals with the cumulative pair count and mean delay."""
    cumulative_window = Window.partitionBy("owneruserid").orderBy("answer_month")
    pairs_to_date = F.sum("pair_count").over(cumulative_window)
    return totals.select(
        "owneruserid",
        "answer_month",
        "pair_count",
        F.col("delay_total").cast("long").alias("delay_seconds"),
        pairs_to_date.alias("pairs_to_date"),
        mean_minutes(F.sum("delay_total").over(cumulative_window), pairs_to_date).alias(
            "mean_to_date"
        ),
    )


def report_at(
    totals: DataFrame, month: datetime.date, min_answers: int = MIN_ANSWERS
) -> DataFrame:
    """Return responder means and counts as of the end of ``month``, pruning later partitions."""
    answer_count = F.sum("pair_count")
    stats = (
        totals.filter(F.col("answer_month") <= month)
        .groupBy("owneruserid")
        .agg(
            mean_minutes(F.sum("delay_total"), answer_count).alias("mean_time_delta"),
            answer_count.alias("answers_count"),
        )
    )
    return having_min_answers(stats, min_answers)


def _monthly_totals(posts: DataFrame) -> DataFrame:
    month = utc_month("answer_ts").alias("answer_month")
    totals = delay_stats(kept_pairs(posts), "owneruserid", month, count="pair_count")
    return totals.drop("mean_time_delta")
