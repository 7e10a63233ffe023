"""Test edge cases of the column functions."""

import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from answerpace.functions import means, text, times
from answerpace.session import session_settings
from tests.comparing import rows
from tests.sites import BAD_DATES


def apply(spark, column_fn, values):
    array_col = F.lit(list(values)).cast("array<string>")
    input_df = spark.range(1).select(F.explode(array_col).alias("value"))
    return [value for (value,) in rows(input_df.select(column_fn("value")))]


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_parse_timestamp_requires_valid_time_and_exact_format(spark, policy):
    with session_settings(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        *invalid, valid = apply(
            spark, times.parse_timestamp, [*BAD_DATES, "2024-02-29T23:59:59.999"]
        )
    assert invalid == [None] * len(BAD_DATES)
    assert valid == datetime.datetime(2024, 2, 29, 23, 59, 59, 999_000, datetime.UTC)


def test_repair_date_normalizes_format_and_nulls_invalid_dates(spark):
    cases = {
        "2023-05-06T07:08:09.120": "2023-05-06T07:08:09.120",
        " 2023-05-06 07:08:09.12Z\n": "2023-05-06T07:08:09.120",
        "2023-05-06T07:08:09": "2023-05-06T07:08:09.000",
        "2023-05-06T07:08:09.123999": "2023-05-06T07:08:09.123",
        "2023-05-06T07:08:09.123+02:00": None,
        "2023-02-30 07:08:09": None,
        None: None,
    }
    assert apply(spark, times.repair_date, cases) == list(cases.values())


@pytest.mark.parametrize(
    ("start", "end", "seconds", "millis"),
    [
        ("2020-01-01T00:00:00.000", "2020-01-01T00:00:18.600", 18, 18_600),
        ("2020-01-01T00:00:00.900", "2020-01-01T00:00:19.200", 19, 18_300),
        ("1969-12-31T23:59:59.900", "1970-01-01T00:00:00.100", 1, 200),
        ("2023-03-12T01:59:00.000", "2023-03-12T03:01:00.000", 3_720, 3_720_000),
    ],
)
def test_delay_truncates_each_timestamp_before_subtracting(
    spark, start, end, seconds, millis
):
    bounds = [times.parse_timestamp(F.lit(value)) for value in (start, end)]
    delays_df = spark.range(1).select(
        times.delay_seconds(*bounds), times.delay_millis(*bounds)
    )
    assert rows(delays_df) == [(seconds, millis)]


def test_parse_long_accepts_only_in_range_ascii_integers(spark):
    valid = {
        "0": 0,
        "+7": 7,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        None,
        "",
        " 1",
        "1 ",
        "1\n",
        "1.0",
        "1e3",
        "-",
        "٣",
        "1_0",
        "1L",
        str(2**63),
    ]
    assert apply(spark, text.parse_long, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_tag_parsing_deduplicates_and_strips_brackets(spark):
    raw_tags = ["<b><a><b>", "<><A><a", "<<x>>y>", "", None]
    assert apply(spark, text.tag_list, raw_tags) == [["b", "a"], ["A"], ["x"], [], None]
    assert apply(spark, text.first_tag, raw_tags) == ["b", "A", "x", "", ""]


def test_format_delimited_preserves_field_positions(spark):
    line = text.format_delimited([F.lit(None), F.lit("a,b\nc\t"), F.lit(1.5)], sep=",")
    assert rows(spark.range(1).select(line)) == [(",a b c\t,1.5",)]
    with pytest.raises(ValueError):
        text.format_delimited(["a"], sep=", ")


def test_row_digest_distinguishes_nulls_and_field_boundaries(spark):
    distinct_rows = [
        (None, ""),
        ("", None),
        ("", ""),
        (None, None),
        ("a|1:b", None),
        ("a", "b|"),
    ]
    df = spark.createDataFrame(distinct_rows * 2, "a string, b string")
    assert df.select(text.row_digest(["a", "b"])).distinct().count() == len(
        distinct_rows
    )


def test_exact_mean_sorts_correctly_beyond_double_precision(spark):
    scale = 10**6
    ratios = [
        (scale**2 + 1, scale),
        (scale * (scale + 1) + 1, scale + 1),
        (-3, 2),
        (-1, 2),
        (-1, 1),
        (0, 5),
    ]
    assert ratios[0][0] / ratios[0][1] == ratios[1][0] / ratios[1][1]
    df = spark.createDataFrame(ratios, "total long, count long")
    sorted_df = df.orderBy(means.exact_mean("total", "count"), "count")
    assert rows(sorted_df) == sorted(ratios, key=lambda ratio: Fraction(*ratio))
