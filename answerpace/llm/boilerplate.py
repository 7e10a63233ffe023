"""Remove boilerplate lines shared by many sites, such as cookie banners and footers.

A line repeated within one site may be content; a line repeated across many sites is boilerplate.
Distinct sites per line are estimated with a HyperLogLog sketch, which stays small and is partially
aggregated before the shuffle regardless of line frequency. Exact counts are computed only when the
estimate is too close to the threshold to be reliable. Only built-in Spark functions are used.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.llm.tables import unwrap_rows, wrap_rows
from answerpace.operators.joins import join_skewed
from answerpace.workspace import materialize

_PADDING = " \t\r"
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 10,
    sketch_bits: int = 10,
    count_as: str | None = "lines_removed",
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites, keeping every row of ``docs``.

    If ``count_as`` is set, that column holds the number of removed lines. Lines are split on line
    feeds and compared after trimming spaces, tabs and carriage returns. Blank lines and null texts
    are preserved, and a text that is all boilerplate becomes empty. Rows with a null site are
    cleaned but do not contribute to site counts. Duplicate rows are cleaned identically.
    """
    lines = materialize(_hashed_lines(docs, site_col), "lines")
    boilerplate = find_boilerplate_lines(lines, min_sites, sketch_bits)
    removals = (
        join_skewed(lines, boilerplate, ["line_hash"], "left_semi")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("position").alias("cut"))
    )
    keyed_docs = wrap_rows(docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text"))
    # Use a shuffle hash join with the narrow table as the build side to avoid sorting the texts.
    joined = join_skewed(
        keyed_docs, removals.hint("shuffle_hash"), ["doc_id", "text_hash"], "left"
    )

    text = F.col("row.text")
    has_boilerplate = F.isnotnull("cut")
    content_positions = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "cut")
    cleaned_text = F.array_join(
        F.transform(content_positions, lambda pos: F.get("lines", pos)), "\n"
    )
    output_cols = {"text": F.when(has_boilerplate, cleaned_text).otherwise(text)}
    if count_as:
        output_cols[count_as] = F.when(has_boilerplate, F.size("cut")).otherwise(0)
    return unwrap_rows(
        joined.withColumn("lines", F.when(has_boilerplate, _split_lines(text))),
        **output_cols
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Return each ``line_hash`` that occurs with at least ``min_sites`` distinct ``site`` values.

    Each sketch has ``2 ** sketch_bits`` registers. Estimates within six standard errors plus one
    site of the threshold fall back to an exact count.
    """
    if min_sites < 2:
        raise ValueError("A shared line needs at least two sites")
    margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(1 << sketch_bits)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    site_counts = lines.groupBy("line_hash").agg(estimate.alias("sites"))
    candidates = materialize(
        site_counts.filter(F.col("sites") >= min_sites - margin), "spreads"
    )

    is_above_margin = F.col("sites") > min_sites + margin
    verified = (
        join_skewed(
            lines, candidates.filter(~is_above_margin), ["line_hash"], "left_semi"
        )
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return candidates.filter(is_above_margin).union(verified).select("line_hash")


def _hashed_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one narrow row per non-blank line. ``doc_id, text_hash`` identify its source text."""
    keyed_docs = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.col(site_col).cast("string").alias("site"),
        "text",
    )
    line = F.btrim("line", F.lit(_PADDING))
    return (
        keyed_docs.select(
            "*", F.posexplode(_split_lines(F.col("text"))).alias("position", "line")
        )
        .filter(line != "")
        .select(
            "doc_id",
            "text_hash",
            "site",
            "position",
            F.unhex(F.md5(line)).alias("line_hash"),
        )
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")
