"""Monday-to-Saturday business calendar and date filters.

ERP timestamps are timezone-naive. Nothing in this module converts them using the session time zone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    date_add,
    date_sub,
    expr,
    floor,
    get,
    lit,
    sequence,
    weekday,
    when,
)

from stockroute.defaults import warn_if_default

BUSINESS_TIMEZONE = "Africa/Nairobi"
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONDAY, FRIDAY, SATURDAY, SUNDAY = 0, 4, 5, 6

DateLike = date | str


def parse_date(value: DateLike) -> date:
    """Parse a date or ``YYYY-MM-DD`` string, raising ``ValueError`` for anything else."""
    if isinstance(value, date) and not isinstance(value, datetime):
        warn_if_default(value)
        return value
    if not isinstance(value, str) or not re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value
    ):
        raise ValueError(f"Expected a date as YYYY-MM-DD, got {value!r}")
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise ValueError(f"{value!r} is not a date: {error}") from None


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day).cast("timestamp_ntz")


def day_index_column(timestamp_col: str) -> str:
    """Return the name of a timestamp's derived date column, which is null in extracts that do not populate it.

    Spark can skip Parquet row groups using a date predicate, but not a ``timestamp_ntz`` predicate.
    """
    return f"{timestamp_col}_day"


def is_on_or_after(timestamp_col: str, day: date) -> Column:
    """Check whether a timestamp is on or after ``day``. Requires its day index column."""
    day_index = col(day_index_column(timestamp_col))
    return (col(timestamp_col) >= start_of_day(day)) & (
        day_index.isNull() | (day_index >= day)
    )


def is_before(timestamp_col: str, day: date) -> Column:
    """Check whether a timestamp is before ``day``. Requires its day index column."""
    day_index = col(day_index_column(timestamp_col))
    return (col(timestamp_col) < start_of_day(day)) & (
        day_index.isNull() | (day_index < day)
    )


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self):
        if self.start > self.end:
            raise ValueError(f"The start {self.start} is after the end {self.end}")

    @classmethod
    def between(cls, start: DateLike, end: DateLike) -> Period:
        return cls(parse_date(start), parse_date(end))

    @classmethod
    def of_day(cls, day: DateLike) -> Period:
        start = parse_date(day)
        return cls(start, start + timedelta(days=1))

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def last(self) -> date:
        return self.end - timedelta(days=1)

    def has_date(self, date_col: str) -> Column:
        return (col(date_col) >= self.start) & (col(date_col) < self.end)

    def has_time(self, timestamp_col: str) -> Column:
        return is_on_or_after(timestamp_col, self.start) & is_before(
            timestamp_col, self.end
        )

    def dates(self) -> Column:
        """Return the dates in the period as an array column."""
        return F.slice(sequence(lit(self.start), lit(self.end)), 1, self.days)


def timestamp_to_date(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def next_working_day(day: Column | date) -> Column:
    """Return the next day, skipping Sundays."""
    day = lit(day)
    return date_add(day, when(weekday(day) == SATURDAY, 2).otherwise(1))


def previous_working_day(day: Column | date) -> Column:
    """Return the previous day, skipping Sundays."""
    day = lit(day)
    return date_sub(day, when(weekday(day) == MONDAY, 2).otherwise(1))


def roll_forward(day: Column | date) -> Column:
    """Roll a Sunday forward to Monday, leaving other days unchanged."""
    day = lit(day)
    return when(weekday(day) == SUNDAY, date_add(day, 1)).otherwise(day)


def weekday_name(day: Column | str) -> Column:
    return get(lit(list(WEEKDAY_NAMES)), weekday(day))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def business_date(utc_timestamp: str, zone: str = BUSINESS_TIMEZONE) -> Column:
    """Convert a UTC timestamp to the local date in ``zone``."""
    return convert_timezone(lit("UTC"), lit(zone), utc_timestamp).cast("date")


def time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp. The size is truncated to whole seconds."""
    seconds = (timestamp - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("long")
    return floor(seconds / int(bucket_size.total_seconds()))
