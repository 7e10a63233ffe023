"""Build the fastest-responder report from the posts and users tables at whole-second precision."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from answerpace.functions.text import format_delimited
from answerpace.operators.pairs import MIN_DELAY_MINUTES, kept_pairs
from answerpace.operators.responders import (
    MIN_ANSWERS,
    delay_stats,
    having_min_answers,
    join_user_profile,
    sort_by_mean_delay,
    mean_delay_sort_key,
    top_k,
)
from answerpace.schemas import POSTS, USERS
from answerpace.sources.catalog import scan_with_schema, scan_table, sink_table
from answerpace.sources.tsv import sink_tsv

REPORT_COLUMNS = (
    "owneruserid",
    "mean_time_delta",
    "answers_count",
    "user_id",
    "displayname",
    "reputation",
)
REPORT_LINE_SCHEMA = (
    StructType()
    .add("mean_time_delta", "double")
    .add("user_id", "long")
    .add("name_field", "string")
    .add("answers_count", "long")
)
PREVIEW_ROWS = 20


def responder_stats(
    posts: DataFrame,
    min_delay_minutes: float = MIN_DELAY_MINUTES,
    min_answers: int = MIN_ANSWERS,
) -> DataFrame:
    """Compute ``delay_stats`` per responder with enough eligible pairs, including unknown users."""
    pairs = kept_pairs(posts, min_delay_minutes=min_delay_minutes)
    return having_min_answers(delay_stats(pairs, "owneruserid"), min_answers)


def fast_responders(
    posts: DataFrame,
    users: DataFrame,
    min_delay_minutes: float = MIN_DELAY_MINUTES,
    min_answers: int = MIN_ANSWERS,
) -> DataFrame:
    """Return users sorted by mean minutes from a question to their accepted answer, fastest first.

    Each responder appears once per matching row in ``users``.
    """
    return sort_by_mean_delay(
        _report_rows(posts, users, min_delay_minutes, min_answers)
    )


def publish_report(
    spark: SparkSession,
    report_table: str,
    posts_table: str = "posts",
    users_table: str = "users",
    min_delay_minutes: float = MIN_DELAY_MINUTES,
    min_answers: int = MIN_ANSWERS,
) -> DataFrame:
    """Save the report as a new managed table, print a preview and return the sorted report.

    If the table already exists, it is left unchanged and the job fails before computing the report.
    The preview is read from the saved table to avoid recomputation.
    """
    posts = scan_with_schema(spark, posts_table, POSTS)
    users = scan_with_schema(spark, users_table, USERS)
    sink_table(_report_rows(posts, users, min_delay_minutes, min_answers), report_table)
    saved_report = scan_table(spark, report_table)
    top_k(saved_report, PREVIEW_ROWS).show(PREVIEW_ROWS)
    return sort_by_mean_delay(saved_report)


def get_top_responders(
    posts: DataFrame, users: DataFrame, k: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the top ``k`` rows, numbered in ``place``. Break ties by id, name and reputation."""
    sort_columns = ["_speed", "user_id", "displayname", "reputation"]
    report = join_user_profile(responder_stats(posts), users).withColumn(
        "_speed", mean_delay_sort_key()
    )
    top_responders = report.orderBy(*sort_columns).limit(k)
    return top_responders.select(
        F.row_number().over(Window.orderBy(*sort_columns)).alias("place"),
        "user_id",
        "mean_time_delta",
        "answers_count",
        "displayname",
        "reputation",
    )


def publish_report_tsv(
    posts: DataFrame, users: DataFrame, path: str, single_file: bool = True
) -> None:
    """Write the report as sorted TSV with the fields of ``REPORT_LINE_SCHEMA``."""
    report = join_user_profile(responder_stats(posts), users).withColumn(
        "name_field", format_delimited(["displayname"])
    )
    sink_tsv(
        report,
        path,
        [mean_delay_sort_key(), "user_id", "name_field"],
        single_file,
        REPORT_LINE_SCHEMA.names,
    )


def _report_rows(
    posts: DataFrame, users: DataFrame, min_delay_minutes: float, min_answers: int
) -> DataFrame:
    stats = responder_stats(posts, min_delay_minutes, min_answers)
    return join_user_profile(stats, users).select(*REPORT_COLUMNS)
