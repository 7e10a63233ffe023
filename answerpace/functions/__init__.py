"""Column expressions. All use Spark's built-in functions and run in the JVM."""

from answerpace.functions.text import format_delimited, parse_long, tag_list
from answerpace.functions.times import (
    delay_millis,
    delay_minutes,
    delay_seconds,
    epoch_seconds,
    parse_timestamp,
    repair_date,
)
from answerpace.functions.xml_rows import map_lookup

__all__ = [
    "delay_millis",
    "delay_minutes",
    "delay_seconds",
    "epoch_seconds",
    "format_delimited",
    "map_lookup",
    "parse_long",
    "parse_timestamp",
    "repair_date",
    "tag_list",
]
