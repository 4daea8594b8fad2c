"""Date and time arithmetic on timezone-naive timestamps.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayofweek,
    hour,
    lit,
    month,
    substring,
    timestamp_add,
    to_date,
    trunc,
    unix_date,
    when,
    year,
)

EPOCH = datetime(1970, 1, 1)
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY


def timestamp_ntz_lit(time: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; ``lit`` alone would create a timezone-aware one."""
    return lit(time.isoformat()).cast("timestamp_ntz")


def day_start(time: Column | str) -> Column:
    """Truncate a timestamp to midnight."""
    return to_date(time).cast("timestamp_ntz")


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add("HOUR", hour(time), day_start(time))


def month_start(time: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(time), "month")


def month_key(time: Column | str) -> Column:
    """Return a monthly partition key such as 202407, or 0 for a null timestamp."""
    return coalesce(year(time) * 100 + month(time), lit(0))


def day_number(time: Column | str) -> Column:
    """Return days since 1970-01-01, for window frames that span calendar days."""
    return unix_date(to_date(time))


def day_of_week(time: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(time) - 1


def is_weekend(time: Column | str) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return day_of_week(time).isin(6, 0)


def calendar_parts(time: Column | str) -> list[Column]:
    """Return the four calendar columns shared by all marts."""
    return [
        hour(time).alias("hour_of_day"),
        day_of_week(time).alias("day_of_week"),
        month(time).alias("month_of_year"),
        year(time).alias("year"),
    ]


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (end - start).cast("decimal(20, 6)").cast("double")


def epoch_seconds(time: Column) -> Column:
    """Return whole seconds since 1970-01-01 00:00."""
    return (time - timestamp_ntz_lit(EPOCH)).cast("long")


def timestamp_from_epoch_text(text: Column) -> Column:
    """Parse a timestamp stored as a string by a legacy warehouse.

    The first ten digits of an epoch value are read as seconds, whether its unit is milli-, micro-
    or nanoseconds. An ISO date prefix parses to midnight on that date; anything else returns null.
    """
    prefix = substring(text, 1, 10)
    return when(
        prefix.rlike(r"^\d+\z"),
        timestamp_add("SECOND", prefix.try_cast("long"), timestamp_ntz_lit(EPOCH)),
    ).when(
        prefix.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), prefix.try_cast("timestamp_ntz")
    )
