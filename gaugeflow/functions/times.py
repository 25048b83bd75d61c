"""Timestamp and calendar helpers. All use UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    format_string,
    get,
    lit,
    make_date,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Start and end dates, both inclusive.
DateRange = tuple[date, date]

# Meteorological seasons, starting with December to February.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")

# The only timestamp format accepted from feeds: ISO 8601 with whole seconds and an explicit offset.
TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)\z"


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), UTC)


def months_in_range(start_date: date, end_date: date) -> list[tuple[int, int]]:
    """Return (year, month) for every month that overlaps the date range."""
    if start_date > end_date:
        raise ValueError(
            f"the range starts on {start_date}, after its end on {end_date}"
        )
    month_indexes = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [(index // 12, index % 12 + 1) for index in month_indexes]


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def parse_instant(text: Column) -> Column:
    """Parse a timestamp string, returning null for unsupported formats and invalid dates."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_instant(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 with a Z suffix, truncated to seconds."""
    second_of_day = pmod(unix_seconds(timestamp), lit(86400))
    time_parts = (
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    date_str = utc_date(timestamp).cast("string")
    return concat(date_str, format_string("T%02d:%02d:%02dZ", *time_parts))


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp, from the Unix epoch."""
    return floor(unix_seconds(timestamp) / duration.total_seconds())


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp for an index produced by `period_index`."""
    return timestamp_micros(index * to_microseconds(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def hour_of_month(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the start of the month."""
    return (dayofmonth(utc_date(timestamp)) - 1) * 24 + utc_hour(timestamp)


def month_columns(timestamp: Column | str) -> dict[str, Column]:
    """Derive the `year` and `month` partition columns from a timestamp."""
    date_col = utc_date(timestamp)
    return {"year": year(date_col), "month": F.month(date_col)}


def date_key(date_col: Column) -> Column:
    """Convert a date to the yyyyMMdd integer key of the date dimension."""
    return year(date_col) * 10000 + F.month(date_col) * 100 + dayofmonth(date_col)


def date_from_key(key: Column) -> Column:
    """Convert a yyyyMMdd date key back to a date."""
    return make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def season(month: Column) -> Column:
    """Return the meteorological season for a month."""
    return get(lit(list(SEASONS)), (month % 12 / 3).cast("int"))


def is_weekend(date_col: Column) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return weekday(date_col) >= 5


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. An interval would follow the session time zone's DST."""
    return timestamp_micros(unix_micros(timestamp) + to_microseconds(duration))


def elapsed_time(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from `start` to `end` as a fractional number of the given unit."""
    return (unix_micros(end) - unix_micros(start)) / to_microseconds(unit)


def follows_within(
    start: Column | str, end: Column | str, max_gap: timedelta
) -> Column:
    """Check whether `end` is at most `max_gap` after `start`."""
    return unix_micros(end) - unix_micros(start) <= to_microseconds(max_gap)


def in_date_range(timestamp: Column, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp is in an inclusive date range. Supports predicate pushdown."""
    return (timestamp >= start_of_day(start_date)) & (
        timestamp < start_of_day(end_date) + DAY
    )


def may_be_on_or_after(text: Column, start_date: date) -> Column:
    """Build a pushdown filter for unparsed timestamp strings that may be on or after a date.

    The strings sort by local date, which is within one day of the UTC date for any offset.
    """
    return text >= (start_date - DAY).isoformat()


def may_be_on_or_before(text: Column, end_date: date) -> Column:
    """Build a pushdown filter for unparsed timestamp strings that may be on or before a date."""
    return text < (end_date + 2 * DAY).isoformat()


def may_be_in_date_range(text: Column, start_date: date, end_date: date) -> Column:
    """Build a pushdown filter for unparsed timestamp strings that may be within a date range."""
    return may_be_on_or_after(text, start_date) & may_be_on_or_before(text, end_date)
