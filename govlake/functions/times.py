"""Date and timestamp expressions, always evaluated in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7

_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_NAIVE_TIMESTAMP_PATTERN = _TIMESTAMP_PATTERN + r"\z"
_ZONED_TIMESTAMP_PATTERN = _TIMESTAMP_PATTERN + r"(Z|[+-]\d\d:\d\d)\z"


def parse_time(text: Column | str) -> Column:
    """Read ISO 8601 text such as ``2025-03-08T10:03:39.5Z``; null for anything else.

    Text without a zone is UTC. The shape is checked first, because a bare cast would also accept
    ``2025`` or ``10:03`` and fill in the rest.
    """
    trimmed = F.trim(text)
    zoned = F.when(
        trimmed.rlike(_NAIVE_TIMESTAMP_PATTERN), F.concat(trimmed, F.lit("Z"))
    )
    return zoned.when(trimmed.rlike(_ZONED_TIMESTAMP_PATTERN), trimmed).try_cast(
        "timestamp"
    )


def time_bucket(time: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``time``, counted from the epoch."""
    return F.floor(F.unix_seconds(time) / seconds)


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(time_bucket(time, SECONDS_PER_DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(time_bucket(time, 3600) * 3600)


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, truncating each to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def year_month(day: Column | str) -> Column:
    """Format a date as year and month, e.g. ``2025-03``."""
    return F.date_format(day, "yyyy-MM")


def calendar_attributes(day: str) -> dict[str, Column]:
    """Return the date dimension attributes used by reports, keyed by column name."""
    return {
        "year": F.year(day),
        "month": F.month(day),
        "month_name": F.date_format(day, "MMMM"),
        "day": F.day(day),
        "day_name": F.date_format(day, "EEEE"),
        "year_month": year_month(day),
        "is_weekend": F.weekday(day) >= 5,
    }
