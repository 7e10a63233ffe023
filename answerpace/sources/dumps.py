"""Read and write XML dumps with one ``<row ... />`` element per line.

Dumps are read as plain text and parsed line by line. Spark's XML source would read each file in
a single task, whereas text files of any size are splittable at line boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from answerpace.functions import xml_rows
from answerpace.functions.columns import evaluate_once
from answerpace.functions.text import parse_as
from answerpace.operators.cleaning import tagged_union
from answerpace.schemas import POST_ATTRIBUTES, USER_ATTRIBUTES
from answerpace.sources.files import (
    read_table,
    validate_output_paths,
    sink_overwrite,
    write_splits,
)
from answerpace.sources.text import scan_text_lines
from answerpace.workspace import scratch_path

LOADED = "loaded"
QUARANTINED = "quarantined"

# Takes the name of a text column and returns a predicate matching lines that contain records.
RowPredicate = Callable[[str], Column]


class LoadedDump(NamedTuple):
    """A dump's typed rows and its quarantined records, with their raw text in column ``line``."""

    rows: DataFrame
    quarantine: DataFrame


def export_dump(spark: SparkSession, data_dir: str, name: str) -> str:
    """Export a table of dump lines from ``data_dir`` to text files and return the output path."""
    path = scratch_path(spark, name)
    read_table(spark, data_dir, name).select("line").write.text(path)
    return path


def read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the posts and users dumps as one DataFrame of ``dump_name, line_id, line``."""
    dumps = {
        name: read_table(spark, data_dir, f"{name}_dump") for name in ("posts", "users")
    }
    return tagged_union(dumps, "dump_name")


def xml_rows_to_map(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``attrs``, a map of its XML attributes, and drop non-row lines."""
    other_columns = [column for column in lines.columns if column != "line"]
    return (
        lines.filter(xml_rows.is_row_line("line"))
        .withColumn("_names", xml_rows.attribute_names("line"))
        .withColumn("_values", xml_rows.attribute_values("line"))
        .select(
            *other_columns,
            evaluate_once(xml_rows.last_wins_map("_names", "_values")).alias("attrs"),
        )
    )


def xml_row_attributes(lines: DataFrame) -> DataFrame:
    """Explode each XML row into one ``attr_name``, ``attr_value`` row per attribute."""
    attrs_df = xml_rows_to_map(lines)
    return attrs_df.select(
        "*", F.explode("attrs").alias("attr_name", "attr_value")
    ).drop("attrs")


def with_attributes(lines: DataFrame, attributes: Mapping[str, DataType]) -> DataFrame:
    """Add ``attributes`` as typed columns, parsed permissively. Non-row lines get nulls."""
    tokens = F.when(xml_rows.is_row_line("line"), xml_rows.attribute_tokens("line"))
    string_columns = {
        name.lower(): xml_rows.token_lookup("_reversed", name) for name in attributes
    }
    return (
        lines.withColumn("_tokens", tokens)
        .withColumn("_reversed", evaluate_once(xml_rows.reverse_tokens("_tokens")))
        .withColumns(string_columns)
        .drop("_tokens", "_reversed")
        .withColumns(_parse_typed_columns(attributes))
    )


def parse_rows(lines: DataFrame, attributes: Mapping[str, DataType]) -> DataFrame:
    """Parse XML rows, recovering intact attributes from malformed lines. Entities stay encoded."""
    return (
        with_attributes(lines, attributes)
        .filter(xml_rows.is_row_line("line"))
        .drop("line")
    )


def decode_rows(
    lines: DataFrame,
    attributes: Mapping[str, DataType],
    is_row: RowPredicate = xml_rows.is_row_line,
) -> DataFrame:
    """Parse and decode XML rows into typed columns, keeping malformed lines in ``corrupt_line``."""
    parsed = evaluate_once(xml_rows.parse_row_element("_element", list(attributes)))
    string_columns = [
        xml_rows.decoded_lookup("_parsed", name).alias(name.lower())
        for name in attributes
    ]
    corrupt_line = F.when(~xml_rows.is_well_formed("_parsed"), F.col("line"))
    return (
        lines.filter(is_row("line"))
        .withColumn("_element", xml_rows.row_element("line", list(attributes)))
        .withColumn("_parsed", parsed)
        .select(*string_columns, corrupt_line.alias("corrupt_line"))
        .withColumns(_parse_typed_columns(attributes))
    )


def ingest_posts_xml(
    spark: SparkSession, path: str, decode_entities: bool = False
) -> DataFrame:
    """Parse a posts dump. Corrupt lines are dropped if decoding, otherwise parsed permissively."""
    return _ingest(scan_text_lines(spark, path), POST_ATTRIBUTES, decode_entities)


def ingest_users_xml(
    spark: SparkSession, path: str, decode_entities: bool = False
) -> DataFrame:
    """Parse a users dump as in :func:`ingest_posts_xml`, dropping rows with a null ID."""
    users = _ingest(scan_text_lines(spark, path), USER_ATTRIBUTES, decode_entities)
    return users.filter(F.col("id").isNotNull())


def load_posts_dump(
    spark: SparkSession,
    path: str,
    output: str,
    is_row: RowPredicate = xml_rows.is_row_line,
    sort_by: Sequence[str] = (),
) -> LoadedDump:
    """Decode a posts dump in one pass, writing valid and quarantined rows under ``output``.

    Use ``sort_by`` to sort each file by the columns that downstream queries filter on.
    """
    validate_output_paths(spark, [path], [output])
    posts = decode_rows(scan_text_lines(spark, path), POST_ATTRIBUTES, is_row)
    return _store(posts, output, sort_by)


def load_users_dump(
    spark: SparkSession,
    path: str,
    output: str,
    is_row: RowPredicate = xml_rows.is_row_line,
) -> LoadedDump:
    """Load a users dump as in :func:`load_posts_dump`, dropping well-formed rows with a null ID."""
    validate_output_paths(spark, [path], [output])
    users = decode_rows(scan_text_lines(spark, path), USER_ATTRIBUTES, is_row)
    return _store(
        users.filter(F.col("id").isNotNull() | F.col("corrupt_line").isNotNull()),
        output,
    )


def write_posts_dump(posts: DataFrame, path: str) -> None:
    """Write posts to UTF-8 text files, one XML row per line, overwriting any existing output."""
    df = posts.select([F.col(name.lower()).alias(name) for name in POST_ATTRIBUTES])
    int_fields = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    string_columns = {name: F.col(name).cast("string") for name in POST_ATTRIBUTES}
    sink_overwrite(
        df.select(xml_rows.format_row(string_columns, int_fields).alias("line")),
        path,
        "text",
    )


def _parse_typed_columns(attributes: Mapping[str, DataType]) -> dict[str, Column]:
    return {
        name.lower(): parse_as(name.lower(), dtype)
        for name, dtype in attributes.items()
    }


def _ingest(
    lines: DataFrame, attributes: Mapping[str, DataType], decode: bool
) -> DataFrame:
    if not decode:
        return parse_rows(lines, attributes)
    return (
        decode_rows(lines, attributes)
        .filter(F.col("corrupt_line").isNull())
        .drop("corrupt_line")
    )


def _store(
    decoded_df: DataFrame, output: str, sort_by: Sequence[str] = ()
) -> LoadedDump:
    split_key = F.when(F.col("corrupt_line").isNull(), LOADED).otherwise(QUARANTINED)
    valid_df, corrupt_df = write_splits(
        decoded_df, output, split_key, [LOADED, QUARANTINED], sort_by
    )
    return LoadedDump(
        valid_df.drop("corrupt_line"), corrupt_df.select("corrupt_line").toDF("line")
    )
