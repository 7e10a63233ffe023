"""Entry points that run each report variant on a data directory, with outputs in scratch space."""

from pyspark.sql import DataFrame, SparkSession

from answerpace.plans import dump_report, exchange, report, report_sql
from answerpace.sources.catalog import mount_tables, scratch_database, temporary_view
from answerpace.sources.dumps import export_dump
from answerpace.sources.files import read_tables
from answerpace.sources.tsv import read_tsv
from answerpace.workspace import scratch_path


def fast_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the report as a managed table and print a preview.

    This is the variant for scheduled runs: it reads catalog tables and never overwrites a table.
    """
    database = mount_tables(spark, data_dir, ["posts", "users"])
    return report.publish_report(
        spark, f"{database}.fast_responders", f"{database}.posts", f"{database}.users"
    )


def fast_responders_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report with a single SQL statement, without persisting anything.

    Intended for analysts and tools that only use SQL.
    """
    posts, users = read_tables(spark, data_dir, "posts", "users")
    with temporary_view(posts) as posts_view, temporary_view(users) as users_view:
        return report_sql.fast_responders_sql(spark, posts_view, users_view)


def fast_responders_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 rows of the report.

    This is enough for a leaderboard and avoids a full sort.
    """
    return report.get_top_responders(*read_tables(spark, data_dir, "posts", "users"))


def report_tsv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report as a single TSV file and read it back with line numbers.

    The file is meant for non-Spark tools, so display names cannot add line or field delimiters.
    """
    path = scratch_path(spark, "report")
    report.publish_report_tsv(*read_tables(spark, data_dir, "posts", "users"), path)
    return read_tsv(spark, path, report.REPORT_LINE_SCHEMA)


def fast_responders_from_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report from dump files at millisecond precision.

    It needs no catalog, so it can run as soon as an export arrives.
    """
    return dump_report.fast_responders_from_xml(spark, *_export_dumps(spark, data_dir))


def stage_answer_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the owner and delay of each eligible pair in the posts dump as SequenceFiles.

    Hadoop jobs can consume these without parsing the dump again.
    """
    posts_path = export_dump(spark, data_dir, "posts_dump")
    return dump_report.stage_answer_delays(
        spark, posts_path, scratch_path(spark, "delays")
    )


def sequencefile_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the millisecond-precision report in two steps that exchange SequenceFiles.

    A Hadoop job can produce the delays or consume the results with no changes on either side.
    """
    posts, users = read_tables(spark, data_dir, "posts", "users")
    delays_path = scratch_path(spark, "delays")
    summaries_path = scratch_path(spark, "summaries")
    exchange.send_delays(posts, delays_path)
    exchange.summarize_delays(users, delays_path, summaries_path)
    return exchange.read_summaries(spark, summaries_path)


def dump_to_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dumps into catalog tables and compute the report from them.

    This covers the full pipeline from a new export to queryable tables with decoded text.
    """
    database = scratch_database(spark)
    location = scratch_path(spark, "tables")
    return dump_report.dump_to_catalog_report(
        spark, *_export_dumps(spark, data_dir), database, location
    )


def _export_dumps(spark: SparkSession, data_dir: str) -> list[str]:
    return [export_dump(spark, data_dir, name) for name in ("posts_dump", "users_dump")]
