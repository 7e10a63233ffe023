"""Attributes of dump lines such as ``<row Id="12" PostTypeId="2" />``.

There are two readings. The lenient one takes every complete ``name="value"`` item as written and
so salvages damaged lines. The strict one is Spark's XML parser: it decodes entities and refuses
lines that are not well-formed.
"""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from answerpace.functions.columns import ColumnOrName, as_column

# Match a full run of name characters; anchoring keeps the scan linear on long words.
_ATTRIBUTE_NAME = r"(?<![\w:.-])[\w:.-]++"
_ATTRIBUTE = rf'({_ATTRIBUTE_NAME})="([^"]*)"'
_TOKEN = rf'\G(?<==")[^"]*(?=")|{_ATTRIBUTE_NAME}="'

_QUOTED = r"""(?:"[^"]*"|'[^']*')"""
_SPACE = r"[ \t\r\n]"
_START_TAG = rf"""(?s)\A\s*<row(?=[\s/>])((?:[^"'>/]+|{_QUOTED})*+)"""
_SINGLE_ROW_ELEMENT = (
    rf"{_START_TAG}(?:/>|>.*</row{_SPACE}*>)(?:{_SPACE}|<!--.*?-->|<\?.*?\?>)*+\z"
)

# XML escapes for attribute values. The ampersand must come first to avoid double escaping.
_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#x9;",
    "\n": "&#xA;",
    "\r": "&#xD;",
}
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"

# Spark's XML parser rejects attribute values longer than this.
_LONGEST_ATTRIBUTE = 2**19
_XML_OPTIONS = {
    "attributePrefix": "@",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def is_row_line(line: ColumnOrName) -> Column:
    """Check whether a line contains a record rather than a prolog, root tag or other element."""
    return F.ltrim(line, F.lit(" \t")).startswith("<row ")


def opens_row_element(line: ColumnOrName) -> Column:
    """Like :func:`is_row_line`, but accept any character that XML allows after the tag name."""
    return as_column(line).rlike(rf"\A{_SPACE}*<row(?:{_SPACE}|[/>])")


def format_row(
    values: Mapping[str, Column], integer_fields: Collection[str] = ()
) -> Column:
    """Serialise string columns as a ``<row />`` line with one attribute per non-null value.

    Values round-trip through an XML parser, except that invalid XML characters become U+FFFD.
    ``integer_fields`` names the values that were cast from integers, and so need no escaping.
    """
    escaped = {
        name: text if name in integer_fields else _escape_xml(text)
        for name, text in values.items()
    }
    attributes = [
        F.concat(F.lit(f'{name}="'), text, F.lit('"')) for name, text in escaped.items()
    ]
    return F.concat_ws(" ", F.lit("<row"), *attributes, F.lit("/>"))


def attribute_names(line: ColumnOrName) -> Column:
    """Extract the names of a line's complete attributes in order, including duplicates."""
    return F.regexp_extract_all(line, F.lit(_ATTRIBUTE), 1)


def attribute_values(line: ColumnOrName) -> Column:
    """Extract the undecoded values corresponding to :func:`attribute_names`."""
    return F.regexp_extract_all(line, F.lit(_ATTRIBUTE), 2)


def last_wins_map(names: ColumnOrName, values: ColumnOrName) -> Column:
    """Build a map from two parallel arrays, keeping the last value for duplicate names."""
    distinct_names = F.array_distinct(names)
    last_values = F.transform(
        distinct_names,
        lambda name: F.element_at(
            values, -F.array_position(F.reverse(names), name).cast("int")
        ),
    )
    has_duplicates = F.size(distinct_names) < F.size(names)
    return F.map_from_arrays(
        distinct_names, F.when(has_duplicates, last_values).otherwise(as_column(values))
    )


def map_lookup(attrs: ColumnOrName, names: Sequence[str]) -> list[Column]:
    """Extract case-sensitive map keys as columns with lower-case aliases (null if missing)."""
    return [F.try_element_at(attrs, F.lit(name)).alias(name.lower()) for name in names]


def attribute_tokens(line: ColumnOrName) -> Column:
    """Split a line's attributes into alternating ``Name="`` and ``value`` tokens in one scan.

    When the attribute names are known, :func:`token_lookup` on these is over twice as fast as
    building the map. Only name tokens contain a quote, so a value cannot be mistaken for a name.
    """
    return F.regexp_extract_all(line, F.lit(_TOKEN), 0)


def reverse_tokens(tokens: ColumnOrName) -> Column:
    """Reverse the output of :func:`attribute_tokens`, dropping a trailing name with no value."""
    size = F.array_size(tokens)
    return F.reverse(F.slice(tokens, 1, size - size % 2))


def token_lookup(reversed_tokens: ColumnOrName, name: str) -> Column:
    """Return an attribute's last value from :func:`reverse_tokens` output, or null if missing."""
    name_position = F.array_position(reversed_tokens, f'{name}="').cast("int")
    return F.get(reversed_tokens, name_position - 2)


def row_element(line: ColumnOrName, names: Sequence[str]) -> Column:
    """Preprocess a line for :func:`parse_row_element`, returning null if it is clearly malformed.

    ``from_xml`` matches names case-insensitively, so names that differ from a requested one only in
    case are doubled (``id`` to ``idid``) to make them unknown attributes. Lines in the standard
    format skip this rewrite.
    """
    line = as_column(line)
    names_pattern = "|".join(re.escape(name) for name in names)
    standard_row_pattern = rf'\A\s*<row(?: (?:{names_pattern}|(?!(?i:{names_pattern})=)\w+)="[^"]*")++ ?/>\z'
    case_mismatch_pattern = rf"({_QUOTED})|(?<=\s)(?!(?:{names_pattern})[\s=])((?i:{names_pattern}))(?=\s*=)"
    element = F.when(line.rlike(standard_row_pattern), line).when(
        line.rlike(_SINGLE_ROW_ELEMENT),
        F.regexp_replace(line, case_mismatch_pattern, "$1$2$2"),
    )
    is_oversized = F.octet_length(line) > _LONGEST_ATTRIBUTE
    element = F.when(is_oversized, _with_values_as_text(element)).otherwise(element)
    # These two characters are invalid in XML, but the parser only detects them when escaped.
    return F.when(~line.contains("\ufffe") & ~line.contains("\uffff"), element)


def parse_row_element(element: ColumnOrName, names: Sequence[str]) -> Column:
    """Parse a :func:`row_element` strictly, for :func:`is_well_formed` and :func:`decoded_lookup`.

    ``from_xml`` stops at the end of the first element, so the text is wrapped in a parent element
    to detect any additional ones.

    Compute ``element`` as a separate column. Preprocessing, parsing and casting a row in one step
    generates a method too large for the JVM to compile.
    """
    schema = (
        StructType()
        .add("row", ArrayType(_string_schema([f"@{name}" for name in names])))
        .add("values", _string_schema(names))
        .add("corrupt", StringType())
    )
    return F.from_xml(
        F.concat(F.lit("<line>"), element, F.lit("</line>")), schema, _XML_OPTIONS
    )


def is_well_formed(parsed: ColumnOrName) -> Column:
    """Check whether the parsed line was exactly one well-formed element."""
    parsed = as_column(parsed)
    return parsed["corrupt"].isNull() & F.array_size(parsed["row"]).eqNullSafe(1)


def decoded_lookup(parsed: ColumnOrName, name: str) -> Column:
    """Return the decoded value of attribute ``name`` from a parsed line, or null if missing."""
    parsed = as_column(parsed)
    return F.coalesce(parsed["values"][name], F.get(parsed["row"], 0)[f"@{name}"])


def _with_values_as_text(element: Column) -> Column:
    """Move a row's attribute values into a ``values`` element, where text has no length limit.

    The row is kept with empty values so that the parser still validates its names and structure.
    """
    attributes = F.regexp_extract(element, _START_TAG, 1)
    escaped = F.replace(
        F.translate(attributes, "\t\r\n", "   "), F.lit(">"), F.lit("&gt;")
    )
    attribute_pattern = r"""(?<!\S)([^\s="']++)\s*=\s*(?:"([^"]*)"|'([^']*)')"""
    return F.concat(
        F.lit("<row "),
        F.regexp_replace(attributes, r"""(?:"[^"<]*"|'[^'<]*')""", '""'),
        F.regexp_replace(element, _START_TAG, ""),
        F.lit("<values>"),
        F.regexp_replace(escaped, attribute_pattern, "<$1>$2$3</$1>"),
        F.lit("</values>"),
    )


def _escape_xml(text: Column) -> Column:
    for character, entity in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.regexp_replace(text, _INVALID_XML_CHARS, "\ufffd")


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
