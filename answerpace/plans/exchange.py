"""Build the millisecond-precision report in two steps that exchange data via SequenceFiles.

Either step can be replaced by a non-Spark job. Record values are text, with each field terminated
by U+0000. Directories are write-once: writing to one that already contains records is an error,
so records from different runs are never mixed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.columns import ColumnOrName, as_column
from answerpace.functions.text import parse_long
from answerpace.operators.pairs import accepted_pairs, drop_ownerless, filter_min_delay
from answerpace.operators.responders import (
    MIN_ANSWERS,
    having_min_answers,
    join_then_aggregate,
)
from answerpace.sources.sequence_files import read_records, write_records

FIELD_TERMINATOR = "\0"
DELAY_TAG = "P"


def send_delays(posts: DataFrame, path: str) -> None:
    """Write a record per eligible pair, keyed by owner, with the tag and ``delay_ms`` as fields."""
    eligible_pairs = drop_ownerless(
        filter_min_delay(accepted_pairs(posts, "millisecond"))
    )
    write_records(
        eligible_pairs.select(
            "owneruserid", _serialize_fields(F.lit(DELAY_TAG), "delay_ms")
        ),
        path,
    )


def summarize_delays(
    users: DataFrame, delays_path: str, output_path: str, min_answers: int = MIN_ANSWERS
) -> None:
    """Aggregate delay records from any producer and write one summary record per user.

    The key is the mean delay in minutes, and the fields are user id, name and count. A delay is
    counted once per matching row in ``users``. A malformed record fails the job.
    """
    delay = F.when(_extract_field(0) == DELAY_TAG, parse_long(_extract_field(1)))
    parse_error = F.raise_error(F.format_string("Not a delay record: %s", "value"))
    delays = read_records(users.sparkSession, delays_path).select(
        F.col("key").cast("long").alias("owneruserid"),
        F.coalesce(delay, parse_error).alias("delay_ms"),
    )
    report = having_min_answers(
        join_then_aggregate(delays, users, "millisecond"), min_answers
    )
    fields = _serialize_fields("user_id", "displayname", "answers_count")
    write_records(report.select("mean_time_delta", fields), output_path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by :func:`summarize_delays` into a DataFrame."""
    return read_records(spark, path).select(
        F.col("key").alias("mean_time_delta"),
        parse_long(_extract_field(0)).alias("user_id"),
        _extract_field(1).alias("name_field"),
        parse_long(_extract_field(2)).alias("answers_count"),
    )


def _serialize_fields(*fields: ColumnOrName) -> Column:
    """Serialize fields to text. Nulls become empty strings and embedded terminators are removed."""
    values = [
        F.coalesce(as_column(field).cast("string"), F.lit("")) for field in fields
    ]
    return F.concat_ws(
        FIELD_TERMINATOR,
        *[F.replace(value, F.lit(FIELD_TERMINATOR)) for value in values],
        F.lit("")
    )


def _extract_field(index: int) -> Column:
    return F.split_part("value", F.lit(FIELD_TERMINATOR), F.lit(index + 1))
