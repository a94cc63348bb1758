"""Expressions for timezone-naive timestamps. None of them depends on the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    lit,
    lpad,
    make_dt_interval,
    month,
    trunc,
    unix_seconds,
    when,
    year,
)

from tallyhouse.functions.columns import ColumnOrName, as_column, integer_divide

SECONDS_PER_DAY = 86_400

_EPOCH = date(1970, 1, 1)
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def truncate_to_date(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def truncate_to_month(time: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_date(time), "month")


def start_of_day(day: date | Column) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day).cast("date").cast("timestamp_ntz")


def add_days(time: ColumnOrName, days: Column | int) -> Column:
    """Add whole 24-hour days to a timestamp, preserving its time of day."""
    return as_column(time) + make_dt_interval(lit(days))


def lookback_cutoff(as_of: date | None, days: int) -> Column:
    """Return midnight ``days`` days before ``as_of``, which defaults to today.

    A lookback window covers timestamps strictly after the cutoff and has no upper bound.
    """
    return start_of_day((as_of or date.today()) - timedelta(days=days))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("long")


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return the whole seconds since the Unix epoch."""
    return seconds_between(start_of_day(_EPOCH), time)


def to_utc(instant: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz`` with second precision."""
    return start_of_day(_EPOCH) + make_dt_interval(secs=unix_seconds(instant))


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar month boundaries from ``start`` to ``end``."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp; return null if malformed or invalid."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_iso_date(time: ColumnOrName) -> Column:
    """Format the date part of a timestamp as ``yyyy-MM-dd``."""
    return truncate_to_date(time).cast("string")


def format_two_digits(number: ColumnOrName) -> Column:
    """Format a day or month number as a zero-padded, two-digit string."""
    return lpad(as_column(number).cast("string"), 2, "0")


def format_duration(seconds: ColumnOrName) -> Column:
    """Format seconds like ``1d 02h 03m 04s``, prefixed with ``-`` if negative; null stays null."""
    seconds = as_column(seconds)
    abs_seconds = F.abs(seconds)
    formatted = format_string(
        "%s%dd %02dh %02dm %02ds",
        when(seconds < 0, "-").otherwise(""),
        integer_divide(abs_seconds, SECONDS_PER_DAY),
        integer_divide(abs_seconds, 3600) % 24,
        integer_divide(abs_seconds, 60) % 60,
        abs_seconds % 60,
    )
    return when(seconds.isNotNull(), formatted)
