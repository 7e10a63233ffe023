"""Row-level validation and DataFrame union helpers."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.functions.times import parse_timestamp


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` is null, empty or only whitespace."""
    return df.filter(F.col(key).cast("string").rlike(r"\P{javaWhitespace}"))


def date_status(columns: Sequence[str]) -> Column:
    """Return ``usable`` if all dates parse, ``missing`` if any is null, else ``malformed``."""
    all_valid = reduce(
        and_, [parse_timestamp(column).isNotNull() for column in columns]
    )
    any_null = reduce(or_, [F.col(column).isNull() for column in columns])
    return F.when(any_null, "missing").when(all_valid, "usable").otherwise("malformed")


def skip_bad_timestamps(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows, whose date ``columns`` all parse, and rejected rows."""
    is_valid = date_status(columns) == "usable"
    return df.filter(is_valid), df.filter(~is_valid)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tagged_union(
    inputs: Mapping[str, DataFrame], tag_column: str = "source"
) -> DataFrame:
    """Union DataFrames with different schemas, keeping duplicates and tagging rows by source."""
    return union_by_name(
        *[df.select(F.lit(tag).alias(tag_column), "*") for tag, df in inputs.items()]
    )
