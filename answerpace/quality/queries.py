"""Entry points that run the data quality audits on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from answerpace.operators.cleaning import union_by_name
from answerpace.quality import dump_audits, keys, repairs, report_rules
from answerpace.sources.dumps import read_dump_lines
from answerpace.sources.files import read_table, read_tables
from answerpace.workspace import scratch_path


def dump_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of both dumps by verdict and save the invalid row lines.

    The counts sum to the total line count, so an export can be assessed before it is loaded.
    """
    lines = read_dump_lines(spark, data_dir)
    return dump_audits.audit_lines(lines, scratch_path(spark, "rejects"))


def dump_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty, integer, date and distinct values for each attribute of each dump.

    This exposes schema drift, such as a new attribute or a type change, before it produces nulls.
    """
    return dump_audits.profile_attributes(read_dump_lines(spark, data_dir))


def dump_catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post ids whose type, accepted answer, owner or date differs between dump and catalog.

    These ids explain any mismatch between the pairs computed from the two sources.
    """
    return dump_audits.diff_with_catalog(
        *read_tables(spark, data_dir, "posts_dump", "posts")
    )


def rank_movement_since_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each responder's rank in the dump with their rank in the catalog.

    This shows how much the ranking changes between exports.
    """
    return dump_audits.rank_movement(
        *read_tables(spark, data_dir, "posts_dump", "posts")
    )


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids, orphaned foreign keys and answers accepted by multiple questions.

    Joins raise no error on these keys, so their effect would otherwise go unnoticed.
    """
    return keys.audit_keys(*read_tables(spark, data_dir, "posts", "users"))


def question_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a funnel that counts records by the first report rule that drops them.

    This explains why the report is based on far fewer questions than the site has.
    """
    return report_rules.drop_reasons(*read_tables(spark, data_dir, "posts", "users"))


def precision_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each responder's statistics at second and millisecond precision.

    This accounts for differences between the catalog report and the dump report.
    """
    return report_rules.precision_differences(read_table(spark, data_dir, "posts"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responders and pairs and find the top responder for 20 threshold combinations.

    This shows whether the top rank is sensitive to the choice of the two thresholds.
    """
    return report_rules.threshold_sweep(*read_tables(spark, data_dir, "posts", "users"))


def skip_bad_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write usable and rejected posts separately, and return all posts with their date status.

    Other jobs silently skip invalid creation dates; this one keeps those rows for repair.
    """
    posts = read_table(spark, data_dir, "posts")
    path = scratch_path(spark, "posts")
    tables = repairs.store_by_date_status(posts, path)
    return union_by_name(*tables).select(
        "id", "creationdate", "created_ts", "date_status"
    )


def repair_bad_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid creation date, with a repaired value where only the format was wrong.

    Writing the repaired values back restores those posts to the report.
    """
    rejects = repairs.repair_rejects(read_table(spark, data_dir, "posts"))
    return rejects.select("id", "creationdate", "repaired")


def report_cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responders whose statistics change after repairing dates and deduplicating posts.

    This shows whether cleaning the posts table is worthwhile.
    """
    return repairs.cleaning_effect(*read_tables(spark, data_dir, "posts", "users"))
