"""Helpers for wall-clock (``timestamp_ntz``) values, independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    hour,
    lit,
    make_dt_interval,
    regexp_replace,
    substr,
    trunc,
    typeof,
    unix_date,
    unix_micros,
    when,
)

from dueboard.functions.columns import ColumnOrName, as_column

MICROS_PER_HOUR = 3_600_000_000

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"(?:[ T]\d\d?:\d\d(?::\d\d)?)? *\z"
_PADDED_DAY_FIRST_PATTERN = rf"\A\d\d([./-])\d\d\1{_YEAR_PATTERN}{_TIME_PATTERN}"
_DAY_FIRST_PATTERN = rf"\A *\d\d?([./-])\d\d?\1{_YEAR_PATTERN}{_TIME_PATTERN}"
_YEAR_FIRST_PATTERN = rf"\A *{_YEAR_PATTERN}-\d\d-\d\d{_TIME_PATTERN}"
_RFC3339_PATTERN = (
    rf"\A{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)


def timestamp_ntz_lit(value: date | datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit(datetime)`` would attach a time zone."""
    return lit(str(value)).cast("timestamp_ntz")


def parse_day_first(column: ColumnOrName) -> Column:
    """Parse a day-first or ISO string as ``timestamp_ntz``; timestamps pass through.

    A date is ``yyyy-MM-dd``, or day, month and four-digit year with one consistent separator:
    ``.``, ``/`` or ``-``. It may be followed by a space or ``T`` and ``H:mm`` or ``H:mm:ss``.
    Leading and trailing spaces are ignored. Other formats and invalid timestamps yield null.
    Each value is parsed independently, so the result never depends on other rows.
    """
    column = as_column(column)
    text = column.cast("string")
    # Fast path: most days and months have two digits, and slicing is cheaper than a regex replace.
    sliced = concat(
        concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)),
        substr(text, lit(11)),
    )
    year_first = (
        when(text.rlike(_PADDED_DAY_FIRST_PATTERN), sliced)
        .when(text.rlike(_YEAR_FIRST_PATTERN), text)
        .when(
            text.rlike(_DAY_FIRST_PATTERN),
            regexp_replace(text, r"\A *(\d+).(\d+).(\d+)", "$3-$2-$1"),
        )
    )
    is_timestamp = typeof(column).startswith("timestamp")
    return when(is_timestamp, column.try_cast("timestamp_ntz")).otherwise(
        year_first.try_cast("timestamp_ntz")
    )


def parse_utc(column: ColumnOrName) -> Column:
    """Parse an RFC 3339 timestamp such as ``2024-04-11T07:15:00Z`` to UTC; null if invalid."""
    text = as_column(column)
    micros = unix_micros(
        when(text.rlike(_RFC3339_PATTERN), text).try_cast("timestamp_ltz")
    )
    return timestamp_ntz_lit("1970-01-01") + expr("INTERVAL '0.000001' SECOND") * micros


def hours_interval(hours: int | Column) -> Column:
    """Create an interval of whole hours."""
    return make_dt_interval(hours=lit(hours))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact wall-clock seconds from ``start`` to ``end`` as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional wall-clock hours from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / 3600


def epoch_micros(column: ColumnOrName) -> Column:
    """Return wall-clock microseconds since the Unix epoch, for range frames and time buckets."""
    return (seconds_between(timestamp_ntz_lit("1970-01-01"), column) * 1_000_000).cast(
        "long"
    )


def to_calendar_date(column: ColumnOrName) -> Column:
    """Cast a wall-clock timestamp to a date."""
    return as_column(column).cast("date")


def epoch_hours(column: ColumnOrName) -> Column:
    """Return whole wall-clock hours since the Unix epoch."""
    return unix_date(to_calendar_date(column)) * 24 + hour(column)


def is_in_dates(column: ColumnOrName, dates: Collection[date]) -> Column:
    """Check whether a timestamp falls on one of ``dates``, adding a range filter for pushdown."""
    if not dates:
        return lit(False)
    start = timestamp_ntz_lit(min(dates))
    end = timestamp_ntz_lit(datetime.combine(max(dates), time.max))
    return as_column(column).between(start, end) & to_calendar_date(column).isin(
        list(dates)
    )


def week_start(column: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(to_calendar_date(column), "week")
