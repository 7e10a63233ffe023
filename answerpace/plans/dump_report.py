"""Build the fastest-responder report directly from XML dumps."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from answerpace.functions.xml_rows import opens_row_element
from answerpace.operators.pairs import (
    MIN_DELAY_MINUTES,
    accepted_pairs,
    drop_ownerless,
    filter_min_delay,
    exceeds_min_delay,
    weighted_pairs,
)
from answerpace.operators.responders import (
    MIN_ANSWERS,
    having_min_answers,
    join_then_aggregate,
    sort_by_mean_delay,
)
from answerpace.plans.report import fast_responders
from answerpace.schemas import ANSWER, PAIRING_ATTRIBUTES, POSTS, QUESTION, USERS
from answerpace.sources import dumps
from answerpace.sources.catalog import register_table, scan_table
from answerpace.sources.files import validate_output_paths, split_path, stage_compressed
from answerpace.sources.sequence_files import read_records, write_records
from answerpace.sources.text import scan_text_lines
from answerpace.sources.tsv import sink_tsv
from answerpace.workspace import materialize, scratch_path

log = logging.getLogger(__name__)


def pairing_fields(spark: SparkSession, posts_path: str) -> DataFrame:
    """Parse the five fields needed for pairing from a dump's questions and answers.

    The result is materialized so that the two sides of the self-join do not each parse the dump.
    ``PostTypeId`` must be exactly the string ``1`` or ``2``.
    """
    lines = scan_text_lines(spark, posts_path)
    posts = dumps.parse_rows(lines, {**PAIRING_ATTRIBUTES, "PostTypeId": StringType()})
    post_type = F.col("posttypeid")
    posts = posts.filter(post_type.isin(str(QUESTION), str(ANSWER)))
    return materialize(
        posts.withColumn("posttypeid", post_type.cast("int")), "pairing-fields"
    )


def fast_responders_from_xml(
    spark: SparkSession,
    posts_path: str,
    users_path: str,
    output_path: str | None = None,
    min_delay_minutes: float = MIN_DELAY_MINUTES,
    min_answers: int = MIN_ANSWERS,
    single_file: bool = True,
) -> DataFrame:
    """Build a sorted TSV report from raw dumps at millisecond precision.

    The report has one row per user id, and duplicate user lines multiply its count. The job writes
    these directories in order, overwriting previous output, and stops at the first failure:

    * ``<output_path>-bad-dates``: pairs skipped because of an invalid date;
    * ``<output_path>-stage-1``: filtered delays, with the number of pairs each row represents;
    * ``<output_path>-stage-2``: per-user results;
    * ``<output_path>``: lines of mean, user id, name and count. Defaults to a scratch directory.
    """
    output_path = (
        output_path.rstrip("/") if output_path else scratch_path(spark, "report")
    )
    rejects_path = f"{output_path}-bad-dates"
    stage_1_path = f"{output_path}-stage-1"
    stage_2_path = f"{output_path}-stage-2"
    validate_output_paths(
        spark,
        [posts_path, users_path],
        [rejects_path, stage_1_path, stage_2_path, output_path],
    )

    users = dumps.ingest_users_xml(spark, users_path)
    pairs = weighted_pairs(pairing_fields(spark, posts_path), precision="millisecond")
    is_eligible = exceeds_min_delay(min_delay_minutes) & F.isnotnull("owneruserid")
    pairs = pairs.filter(is_eligible | F.isnull("delay_ms"))
    pairs = materialize(
        pairs.drop("acceptedanswerid", "delay_seconds", "time_delta"), "pairs"
    )
    _report_bad_dates(pairs, rejects_path)

    eligible_pairs = pairs.filter(F.isnotnull("delay_ms"))
    delays = stage_compressed(
        eligible_pairs.select("owneruserid", "delay_ms", "weight"), stage_1_path
    )
    user_stats = having_min_answers(
        join_then_aggregate(delays, users, "millisecond"), min_answers
    )
    report = stage_compressed(user_stats, stage_2_path)
    sink_tsv(report, output_path, ["mean_time_delta", "user_id"], single_file)
    return sort_by_mean_delay(report)


def stage_answer_delays(
    spark: SparkSession,
    posts_path: str,
    output_path: str,
    min_delay_minutes: float = MIN_DELAY_MINUTES,
) -> DataFrame:
    """Stage each eligible pair's owner and ``delay_ms`` in SequenceFiles, and read them back.

    Keys and values are 64-bit integers. A rerun overwrites the previous run's records.
    """
    validate_output_paths(spark, [posts_path], [output_path])
    pairs = accepted_pairs(pairing_fields(spark, posts_path), "millisecond")
    eligible_pairs = drop_ownerless(filter_min_delay(pairs, min_delay_minutes))
    write_records(
        eligible_pairs.select("owneruserid", "delay_ms"), output_path, replace=True
    )
    return read_records(spark, output_path).toDF("owneruserid", "delay_ms")


def load_dumps(
    spark: SparkSession, posts_path: str, users_path: str, database: str, location: str
) -> None:
    """Decode both dumps and load them as the ``posts`` and ``users`` tables of ``database``.

    Every line that opens a ``row`` element is loaded if it is well-formed and quarantined if not.
    Both outputs are stored under ``location``. Each load overwrites the previous one, so rerunning
    an interrupted job creates no duplicates.
    """
    # Pairing scans posts once for questions with an accepted answer and once for answers. This
    # sort order lets each scan skip pages with no matching rows.
    load_posts = partial(
        dumps.load_posts_dump, sort_by=["posttypeid", "acceptedanswerid"]
    )
    table_specs = [
        ("posts", load_posts, posts_path, POSTS),
        ("users", dumps.load_users_dump, users_path, USERS),
    ]
    validate_output_paths(
        spark, [posts_path, users_path], [f"{location}/posts", f"{location}/users"]
    )
    for name, loader, dump_path, schema in table_specs:
        table_path = f"{location}/{name}"
        loader(spark, dump_path, table_path, opens_row_element)
        register_table(
            spark, f"{database}.{name}", split_path(table_path, dumps.LOADED), schema
        )


def dump_to_catalog_report(
    spark: SparkSession, posts_path: str, users_path: str, database: str, location: str
) -> DataFrame:
    """Run :func:`load_dumps`, then compute the whole-second report from the loaded tables."""
    load_dumps(spark, posts_path, users_path, database, location)
    posts = scan_table(spark, f"{database}.posts")
    users = scan_table(spark, f"{database}.users")
    return fast_responders(posts, users).drop("user_id")


def _report_bad_dates(pairs: DataFrame, path: str) -> None:
    invalid_pairs = pairs.filter(F.col("delay_ms").isNull()).drop("delay_ms")
    skipped_count = (
        stage_compressed(invalid_pairs, path).agg(F.sum("weight")).first()[0]
    )
    if skipped_count:
        log.warning(
            "Skipped %d pairs with unusable dates; they are listed in %s",
            skipped_count,
            path,
        )
