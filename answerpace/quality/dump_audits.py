"""Validate dumps before loading and reconcile them against the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from answerpace.functions.means import weighted_count
from answerpace.functions.text import parse_long
from answerpace.functions.times import parse_timestamp
from answerpace.functions.xml_rows import is_row_line
from answerpace.operators.cleaning import tagged_union
from answerpace.operators.joins import join_skewed
from answerpace.operators.lookups import with_keys
from answerpace.operators.ordering import with_rank
from answerpace.operators.responders import mean_delay_sort_key
from answerpace.plans.report import responder_stats
from answerpace.schemas import PAIRING_ATTRIBUTES
from answerpace.sources.dumps import parse_rows, with_attributes, xml_row_attributes
from answerpace.sources.files import sink_overwrite
from answerpace.workspace import materialize

_SHA256_HEX_LENGTH = 64
_LINE_KEY = ("dump_name", "line_id")


def audit_lines(lines: DataFrame, rejects_path: str) -> DataFrame:
    """Count each dump's lines by their first failed check, and save the invalid row lines.

    ``lines`` has ``dump_name, line_id, line``. The verdicts, in order, are ``blank``, ``not_row``,
    ``cut_short``, ``no_id``, ``bad_id``, ``bad_date``, ``repeated_id`` (an earlier row line of the
    dump has the same id) and ``ok``. Lines that fail a per-line check keep their text from the
    first pass, so the text is only read again for duplicate ids.
    """
    validated = materialize(_validate_lines(lines), "line-checks")
    first_occurrences = (
        validated.filter(F.col("id").isNotNull())
        .groupBy("dump_name", "id")
        .agg(F.min("line_id").alias("first_line_id"), F.count("*").alias("lines"))
        .filter(F.col("lines") > 1)
    )
    is_duplicate = (F.col("verdict") == "ok") & (
        F.col("line_id") > F.col("first_line_id")
    )
    verdict = F.when(is_duplicate, "repeated_id").otherwise(F.col("verdict"))
    verdicts = join_skewed(validated, first_occurrences, ["dump_name", "id"], "left")
    verdicts = materialize(
        verdicts.select(*_LINE_KEY, verdict.alias("verdict")), "verdicts"
    )

    duplicates = verdicts.filter(F.col("verdict") == "repeated_id").select(*_LINE_KEY)
    duplicates = with_keys(
        lines.select(*_LINE_KEY, "line"), materialize(duplicates, "repeated")
    )
    invalid_lines = validated.filter(F.isnotnull("line")).select(
        *_LINE_KEY, "line", "verdict"
    )
    rejects = invalid_lines.union(
        duplicates.withColumn("verdict", F.lit("repeated_id"))
    )
    sink_overwrite(rejects, rejects_path)
    return verdicts.groupBy("dump_name", "verdict").agg(
        F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
    )


def profile_attributes(lines: DataFrame) -> DataFrame:
    """Profile value counts and inferred types per dump and attribute name.

    Long values are compared by their SHA-256 hash to avoid shuffling post bodies.
    """
    value = F.col("attr_value")
    value_key = F.when(F.length(value) < _SHA256_HEX_LENGTH, value).otherwise(
        F.sha2(value, 256)
    )
    distinct_values = (
        xml_row_attributes(lines)
        .groupBy(
            "dump_name",
            "attr_name",
            value_key.alias("identity"),
            F.length(value).alias("length"),
            parse_long(value).isNotNull().alias("is_integer"),
        )
        .agg(F.count("*").alias("lines"))
    )
    count_conditions = {
        "line_count": F.lit(True),
        "empty_count": F.col("length") == 0,
        "integer_count": F.col("is_integer"),
        "date_count": parse_timestamp("identity").isNotNull(),
    }
    return distinct_values.groupBy("dump_name", "attr_name").agg(
        *[
            weighted_count(condition, "lines").alias(name)
            for name, condition in count_conditions.items()
        ],
        F.count("*").alias("distinct_count"),
        F.max("length").alias("max_length"),
    )


def diff_with_catalog(dump_lines: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the post ids that were ``added``, ``removed`` or ``changed`` since a dump.

    Only the fields the report reads are compared. An id differs if its set of distinct versions
    differs between the two sources; duplicate rows are ignored.
    """
    dump_posts = parse_rows(
        dump_lines.select("line"), {**PAIRING_ATTRIBUTES, "PostTypeId": LongType()}
    )
    columns = dump_posts.columns
    versions = (
        tagged_union({"dump": dump_posts, "catalog": posts.select(columns)})
        .filter(F.col("id").isNotNull())
        .groupBy(columns)
        .agg(
            F.count_if(F.col("source") == "dump").alias("dump_rows"),
            F.count_if(F.col("source") == "catalog").alias("catalog_rows"),
        )
    )
    change_type = (
        F.when(F.col("dump_rows") == 0, "added")
        .when(F.col("catalog_rows") == 0, "removed")
        .otherwise("changed")
    )
    return (
        versions.groupBy(F.col("id").alias("post_id"))
        .agg(
            F.bool_or(F.least("dump_rows", "catalog_rows") == 0).alias("differs"),
            F.sum("dump_rows").alias("dump_rows"),
            F.sum("catalog_rows").alias("catalog_rows"),
        )
        .filter("differs")
        .select("post_id", change_type.alias("difference"), "dump_rows", "catalog_rows")
    )


def rank_movement(dump_lines: DataFrame, posts: DataFrame) -> DataFrame:
    """Rank responders by mean delay in a dump and in the catalog, and compute the rank change."""
    dump_posts = materialize(
        parse_rows(dump_lines.select("line"), PAIRING_ATTRIBUTES), "dumped-posts"
    )
    stats = tagged_union(
        {"dump": responder_stats(dump_posts), "catalog": responder_stats(posts)}
    )
    ranked = with_rank(
        materialize(stats, "responders"), mean_delay_sort_key(), ["source"]
    )
    rank_columns = [
        F.max(F.when(F.col("source") == source, F.col("rank"))).alias(f"{source}_rank")
        for source in ("dump", "catalog")
    ]
    return (
        ranked.groupBy("owneruserid")
        .agg(*rank_columns)
        .withColumn("places_gained", F.col("dump_rank") - F.col("catalog_rank"))
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Run per-line checks and return each line's verdict, integer id and, if invalid, its text."""
    line, raw_id = F.col("line"), F.col("id")
    trimmed_line = F.btrim(line, F.lit(" \t"))
    verdict = (
        F.when(trimmed_line == "", "blank")
        .when(~is_row_line(line), "not_row")
        .when(~trimmed_line.endswith("/>"), "cut_short")
        .when(raw_id.isNull() | (F.trim(raw_id) == ""), "no_id")
        .when(parse_long(raw_id).isNull(), "bad_id")
        .when(parse_timestamp("creationdate").isNull(), "bad_date")
        .otherwise("ok")
    )
    is_invalid = ~F.col("verdict").isin("ok", "blank", "not_row")
    return (
        with_attributes(lines, {"Id": StringType(), "CreationDate": StringType()})
        .select(
            *_LINE_KEY, "line", parse_long(raw_id).alias("id"), verdict.alias("verdict")
        )
        .withColumn("line", F.when(is_invalid, line))
    )
