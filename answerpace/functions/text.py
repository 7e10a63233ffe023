"""String functions for parsing numbers and tags, formatting delimited lines and hashing rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, LongType

from answerpace.functions.columns import ColumnOrName, as_column

_INTEGER = r"\A[+-]?[0-9]+\z"
_TAG = r"<([^<>]+)>"


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null for invalid values.

    Integers must be an optional sign followed by ASCII digits. A plain cast would also accept
    surrounding whitespace, and incurs the cost of an exception for every invalid value.
    """
    text = as_column(text)
    if isinstance(data_type, IntegralType):
        text = F.when(text.rlike(_INTEGER), text)
    return text.try_cast(data_type)


def parse_long(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer, returning null if blank, padded, fractional or out of range."""
    return parse_as(text, LongType())


def format_delimited(columns: Sequence[ColumnOrName], sep: str = "\t") -> Column:
    """Format columns as one unquoted, delimited line, preserving field positions.

    Null becomes an empty field. A separator or line break inside a value becomes a space.
    """
    if len(sep) != 1 or sep in " \r\n":
        raise ValueError(
            "The separator must be one character, not a space or a line break"
        )
    string_cols = [
        F.coalesce(as_column(column).cast("string"), F.lit("")) for column in columns
    ]
    return F.concat_ws(
        sep, *[F.translate(text, f"{sep}\r\n", "   ") for text in string_cols]
    )


def tag_list(tags: ColumnOrName) -> Column:
    """Extract the distinct tags from a ``<one><two>`` string, preserving their order."""
    return F.array_distinct(F.regexp_extract_all(tags, F.lit(_TAG), 1))


def first_tag(tags: ColumnOrName) -> Column:
    """Return a question's first (primary) tag, or the empty string if it has none."""
    return F.coalesce(F.regexp_extract(tags, _TAG, 1), F.lit(""))


def row_digest(columns: Sequence[ColumnOrName]) -> Column:
    """Hash the columns with SHA-256, so that wide rows can be compared without shuffling them.

    Each value is length-prefixed to disambiguate nulls, empty strings and field boundaries.
    """
    string_cols = [as_column(column).cast("string") for column in columns]
    fields = [
        F.concat_ws(":", F.octet_length(text).cast("string"), text)
        for text in string_cols
    ]
    return F.unhex(F.sha2(F.concat_ws("|", *fields), 256))
