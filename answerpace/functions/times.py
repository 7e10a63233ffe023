"""Timestamp and delay functions. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from answerpace.functions.columns import ColumnOrName, as_column

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MILLIS_PER_MINUTE = 60_000

# Site timestamps are UTC, formatted as yyyy-MM-dd'T'HH:mm:ss.SSS. Year 0 is not a valid year.
_SITE_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}\z"
_LENIENT_TIMESTAMP_PATTERN = (
    r"\A\s*(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(?:\.(\d+))?Z?\s*\z"
)
_SITE_TIMESTAMP_LENGTH = len("yyyy-MM-ddTHH:mm:ss.SSS")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp in the site's exact format, returning null if it is invalid.

    The regex validates the format and the cast validates the date, so out-of-range fields never
    roll over. Unlike a format string, this is unaffected by the session's time parser policy.
    """
    text = as_column(text)
    return F.when(
        text.rlike(_SITE_TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def repair_date(text: ColumnOrName) -> Column:
    """Normalise a date string to the site's format, or return null if it is not a valid UTC time.

    Handles surrounding whitespace, a space instead of ``T``, a trailing ``Z`` and fractional
    seconds of any length. Invalid values, such as month 13, are not corrected.
    """
    text = as_column(text)
    padded = F.regexp_replace(text, _LENIENT_TIMESTAMP_PATTERN, r"$1T$2.$3\000")
    normalised = F.when(
        text.rlike(_LENIENT_TIMESTAMP_PATTERN),
        F.substring(padded, 1, _SITE_TIMESTAMP_LENGTH),
    )
    return F.when(F.isnotnull(parse_timestamp(text)), text).when(
        F.isnotnull(parse_timestamp(normalised)), normalised
    )


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Return the seconds since the Unix epoch, dropping fractional seconds."""
    return F.unix_seconds(ts)


def delay_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` after truncating both to whole seconds."""
    return epoch_seconds(end) - epoch_seconds(start)


def delay_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return :func:`delay_seconds` in fractional minutes."""
    return delay_seconds(start, end) / SECONDS_PER_MINUTE


def delay_millis(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from ``start`` to ``end``."""
    return F.unix_millis(end) - F.unix_millis(start)


def period_number(ts: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the epoch."""
    return F.floor(epoch_seconds(ts) / period_seconds)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(ts, SECONDS_PER_DAY).cast("int"))


def utc_month(ts: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(period_number(ts, SECONDS_PER_HOUR), F.lit(24)).cast("int")


def utc_hour_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(period_number(ts, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def iso_weekday(ts: ColumnOrName) -> Column:
    """Return the UTC day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_date(ts)) + 1
