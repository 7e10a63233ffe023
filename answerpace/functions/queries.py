"""Queries that apply the column functions to full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions import text, times, xml_rows
from answerpace.operators.pairs import accepted_pairs
from answerpace.schemas import PAIRING_ATTRIBUTES
from answerpace.sources.dumps import xml_rows_to_map
from answerpace.sources.files import read_table


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's raw creation date and parsed timestamp (null if invalid)."""
    created_ts = times.parse_timestamp("creationdate").alias("created_ts")
    return read_table(spark, data_dir, "posts").select("id", "creationdate", created_ts)


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's creation time as epoch seconds and as a whole-second timestamp."""
    seconds = times.epoch_seconds(times.parse_timestamp("creationdate"))
    return read_table(spark, data_dir, "posts").select(
        "id",
        seconds.alias("epoch_seconds"),
        F.timestamp_seconds(seconds).alias("whole_second_ts"),
    )


def delay_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted answer's delay in minutes, at whole-second precision."""
    delay = times.delay_minutes("question_ts", "answer_ts").alias("time_delta")
    pairs = accepted_pairs(read_table(spark, data_dir, "posts"))
    return pairs.select("question_id", "answer_id", delay)


def delay_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted answer's delay in milliseconds."""
    delay = times.delay_millis("question_ts", "answer_ts").alias("delay_ms")
    pairs = accepted_pairs(read_table(spark, data_dir, "posts"))
    return pairs.select("question_id", "answer_id", delay)


def parse_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id of each row in the posts dump, as a raw string and as a 64-bit integer."""
    return map_lookup(spark, data_dir).select(
        "line_id", F.col("id").alias("id_text"), text.parse_long("id").alias("id")
    )


def format_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each user's id, name, location and reputation as one tab-separated line."""
    line = text.format_delimited(["id", "displayname", "location", "reputation"])
    return read_table(spark, data_dir, "users").select(line.alias("line"))


def map_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw question-answer pairing attributes from each row in the posts dump."""
    attribute_maps = xml_rows_to_map(read_table(spark, data_dir, "posts_dump"))
    return attribute_maps.select(
        "line_id", *xml_rows.map_lookup("attrs", list(PAIRING_ATTRIBUTES))
    )
