"""Arithmetic on ``timestamp_ntz`` columns, which are treated as UTC throughout the library.

These functions avoid the implicit cast to a zoned timestamp that ``date_trunc`` and
``timestampdiff`` perform, so results do not depend on the session time zone or its DST rules.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampType

from gridtide.functions.columns import ColumnOrName, column

EPOCH = datetime(1970, 1, 1)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_PLAIN_PATTERN = rf"\A{_DATE} {_HOUR_MINUTE}:[0-5][0-9]\z"
_ZONED_PATTERN = rf"\A{_DATE}[ T]{_HOUR_MINUTE}:[0-5][0-9](?:Z|[+-]{_HOUR_MINUTE})?\z"
_ANY_ZONE_PATTERN = r":[0-9.]+\s*[A-Za-z+-]"


class DateFeature(NamedTuple):
    """A calendar feature's output column name and extraction function."""

    column: str
    extract: Callable[[Column], Column]


# Calendar features keyed by config name. Weeks are ISO weeks; Monday is day 0.
DATE_FEATURES = {
    "minute": DateFeature("minute_of_hour", F.minute),
    "hour": DateFeature("hour_of_day", F.hour),
    "dayofweek": DateFeature("day_of_week", F.weekday),
    "day": DateFeature("day_of_month", F.dayofmonth),
    "dayofyear": DateFeature("day_of_year", F.dayofyear),
    "week": DateFeature("iso_week", F.weekofyear),
    "month": DateFeature("month_of_year", F.month),
    "quarter": DateFeature("quarter_of_year", F.quarter),
    "year": DateFeature("calendar_year", F.year),
}


def time_literal(dt: datetime | None) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal; ``lit`` would use the local zone."""
    return F.lit(None if dt is None else dt.isoformat()).cast("timestamp_ntz")


def shift_time(ts: ColumnOrName, steps: Column | int, step: timedelta = HOUR) -> Column:
    """Shift a timestamp by a number of steps; negative values shift it backwards."""
    return column(ts) + F.lit(step) * steps


def day_of(ts: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return column(ts).cast("date")


def floor_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return shift_time(day_of(ts).cast("timestamp_ntz"), F.hour(ts))


def is_on_the_hour(ts: ColumnOrName) -> Column:
    """Check whether a timestamp falls exactly on an hour boundary."""
    return column(ts) == floor_hour(ts)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((column(end) - column(start)).cast("decimal(18,6)") * 1_000_000).cast(
        "long"
    )


def steps_between(
    start: ColumnOrName, end: ColumnOrName, step: timedelta = HOUR
) -> Column:
    """Return the number of steps from ``start`` to ``end``, which may be fractional."""
    return micros_between(start, end) / (step // timedelta(microseconds=1))


def parse_plain_time(text: ColumnOrName) -> Column:
    """Parse a timestamp formatted exactly like ``2024-01-31 18:00:00``, or return null."""
    text = column(text)
    return F.when(text.rlike(_PLAIN_PATTERN), text.try_cast("timestamp_ntz"))


def parse_zoned_time(text: ColumnOrName) -> Column:
    """Parse a timestamp such as ``2024-01-31T18:00:00+05:30`` to UTC, or return null.

    A space may replace the ``T``, the offset may be ``Z`` or omitted, and padding is trimmed.
    """
    text = F.trim(text)
    local_ts = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    sign = F.when(F.substring(text, 20, 1) == "-", -1).otherwise(1)
    minutes = F.substring(text, 21, 2).cast("int") * 60 + F.substring(text, 24, 2).cast(
        "int"
    )
    offset = F.when(F.length(text) > 20, sign * minutes).otherwise(0)
    return F.when(
        text.rlike(_ZONED_PATTERN), shift_time(local_ts, -offset, timedelta(minutes=1))
    )


def parse_any_time(text: ColumnOrName) -> Column:
    """Parse an ISO-like timestamp (fractional seconds and zone optional) to UTC, or return null."""
    text = column(text)
    with_seconds = F.regexp_replace(text, r"([ T][0-9]+:[0-9]+)(?![0-9:])", "$1:00")
    utc_ts = to_utc(with_seconds.try_cast("timestamp"), TimestampType())
    return F.when(text.rlike(_ANY_ZONE_PATTERN), utc_ts).otherwise(
        text.try_cast("timestamp_ntz")
    )


def to_utc(col: ColumnOrName, data_type: DataType) -> Column:
    """Convert a string, date or timestamp column to UTC. Values without a zone are assumed UTC."""
    if isinstance(data_type, StringType):
        return parse_zoned_time(col)
    if isinstance(data_type, TimestampType):
        return shift_time(
            time_literal(EPOCH), F.unix_micros(col), timedelta(microseconds=1)
        )
    return column(col).cast("timestamp_ntz")
