"""Queries that run each reader and writer on full tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.text import parse_long
from answerpace.operators.pairs import accepted_pairs, kept_pairs
from answerpace.operators.responders import count_by_owner, mean_delay_by_owner
from answerpace.operators.users import pick_display_name, project_users
from answerpace.sources import catalog, dumps, files, sequence_files, text, tsv
from answerpace.sources.files import read_table
from answerpace.workspace import scratch_path


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all posts through the catalog."""
    return catalog.scan_table(
        spark, f"{catalog.mount_tables(spark, data_dir, ['posts'])}.posts"
    )


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the posts dump from text files, stripping byte order marks (BOMs)."""
    lines = text.scan_text_lines(
        spark, dumps.export_dump(spark, data_dir, "posts_dump")
    )
    # Spark strips a BOM at the start of a file, but not mid-file BOMs from concatenated exports.
    return lines.select(F.ltrim("line", F.lit("\ufeff")).alias("line"))


def xml_rows_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each XML row's attribute map to a string, sorted by key."""
    formatted_entries = F.transform(
        F.sort_array(F.map_entries("attrs")),
        lambda entry: F.concat(entry["key"], F.lit('="'), entry["value"], F.lit('"')),
    )
    return dumps.xml_rows_to_map(dumps.read_dump_lines(spark, data_dir)).select(
        "dump_name",
        "line_id",
        F.size("attrs").alias("attr_count"),
        F.array_join(formatted_entries, " ").alias("attrs"),
    )


def xml_row_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the XML rows of both dumps into one row per attribute.

    Useful for inspecting an export before defining its schema.
    """
    return dumps.xml_row_attributes(dumps.read_dump_lines(spark, data_dir))


def ingest_posts_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the posts dump permissively into one typed row per XML row.

    Intact attributes are recovered from malformed lines to minimize data loss.
    """
    return dumps.ingest_posts_xml(
        spark, dumps.export_dump(spark, data_dir, "posts_dump")
    )


def ingest_users_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the users dump permissively into typed rows.

    Rows without an integer ID are dropped because they have no join key.
    """
    return dumps.ingest_users_xml(
        spark, dumps.export_dump(spark, data_dir, "users_dump")
    )


def ingest_posts_xml_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed lines of the posts dump into typed rows, decoding XML entities.

    Use this when the text content is needed. Corrupt lines are quarantined.
    """
    path = dumps.export_dump(spark, data_dir, "posts_dump")
    return dumps.load_posts_dump(spark, path, scratch_path(spark, "posts")).rows


def ingest_users_xml_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed lines of the users dump into typed rows, decoding XML entities.

    Use this when names will be displayed. Corrupt lines are quarantined.
    """
    path = dumps.export_dump(spark, data_dir, "users_dump")
    return dumps.load_users_dump(spark, path, scratch_path(spark, "users")).rows


def export_posts_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all posts as an XML dump and read back each line with its post ID.

    This lets jobs that only read dumps run on the catalog's current posts.
    """
    path = scratch_path(spark, "posts-dump")
    dumps.write_posts_dump(read_table(spark, data_dir, "posts"), path)
    post_id = parse_long(F.regexp_extract("line", r'\A<row Id="([^"]*)"', 1))
    return text.scan_text_lines(spark, path).select(post_id.alias("id"), "line")


def stage_accepted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the unfiltered pairs, with timestamps and delays, as Parquet and read them back.

    Downstream jobs can read this table instead of repeating the self-join.
    """
    pairs = accepted_pairs(read_table(spark, data_dir, "posts"))
    return files.stage_compressed(pairs, scratch_path(spark, "pairs"))


def stage_compressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each responder's mean delay as compressed Parquet and read it back."""
    mean_delays = mean_delay_by_owner(kept_pairs(read_table(spark, data_dir, "posts")))
    return files.stage_compressed(mean_delays, scratch_path(spark, "means"))


def sequencefile_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiles to SequenceFiles keyed by user and read them back."""
    profiles = project_users(read_table(spark, data_dir, "users"))
    path = scratch_path(spark, "users")
    sequence_files.write_sequence_files(profiles, path, *profiles.columns)
    return sequence_files.read_sequence_files(spark, path, profiles.schema)


def sink_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each responder's mean delay to sorted TSV files and read them back."""
    mean_delays = mean_delay_by_owner(kept_pairs(read_table(spark, data_dir, "posts")))
    path = scratch_path(spark, "means")
    tsv.sink_tsv(
        mean_delays, path, ["mean_time_delta", "owneruserid"], single_file=False
    )
    return tsv.read_tsv(spark, path, mean_delays.schema)


def sink_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each responder's count of qualifying pairs as a managed table and read it back."""
    table_name = f"{catalog.scratch_database(spark)}.answer_counts"
    catalog.sink_table(
        count_by_owner(kept_pairs(read_table(spark, data_dir, "posts"))), table_name
    )
    return catalog.scan_table(spark, table_name)


def sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiles, overwrite them with one display name per user and read the result."""
    users = read_table(spark, data_dir, "users")
    path = scratch_path(spark, "names")
    files.sink_overwrite(project_users(users), path)
    files.sink_overwrite(pick_display_name(users), path)
    return spark.read.parquet(path)
