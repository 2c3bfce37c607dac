"""Date and time arithmetic that is independent of the session time zone.

Trip times are local wall-clock values (`timestamp_ntz`). Spark's `date_trunc`, `date_format` and `timestamp_diff`
convert them through the session time zone and shift values in a daylight-saving gap, so this module avoids them.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY
SECONDS_PER_DAY = 86_400
SUNDAY, SATURDAY = 1, 7


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than the formatted label."""
    return F.trunc(F.to_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format the month as a `yyyy-MM` string."""
    return F.substring_index(F.to_date(timestamp).cast("string"), "-", 2)


def is_weekend(timestamp: Column | str) -> Column:
    return F.dayofweek(F.to_date(timestamp)).isin(SATURDAY, SUNDAY)


def hour_index(timestamp: Column | str) -> Column:
    """Return wall-clock hours since 1970-01-01 00:00, so consecutive hours differ by one even across midnight."""
    return F.unix_date(F.to_date(timestamp)).cast("long") * HOURS_PER_DAY + F.hour(
        timestamp
    )


def in_hour_range(hours: range, index: Column | None = None) -> Column:
    """Check whether an hour index (by default the `hour_index` column) falls within `hours`."""
    return (F.col("hour_index") if index is None else index).between(
        hours.start, hours.stop - 1
    )


def date_from_index(index: Column) -> Column:
    """Convert an hour index to a date."""
    return F.date_from_unix_date(F.floor(index / HOURS_PER_DAY).cast("int"))


def hour_from_index(index: Column) -> Column:
    """Convert an hour index to the hour of day (0 to 23)."""
    return F.pmod(index, HOURS_PER_DAY).cast("int")


def day_and_hour_columns() -> list[Column]:
    """Derive the `day` and `hour` columns that replace `hour_index` in reports."""
    index = F.col("hour_index")
    return [date_from_index(index).alias("day"), hour_from_index(index).alias("hour")]


def day_of_week() -> Column:
    """Return the day of week of the `hour_index` column, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(date_from_index(F.col("hour_index"))).alias("day_of_week")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return whole seconds from `start` to `end`, truncated toward zero."""
    return (end - start).cast("long")


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Return whole minutes from `start` to `end`, truncated toward zero (119 seconds is one minute)."""
    return (elapsed_seconds(start, end) / 60).cast("long")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timezone-aware timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def moment(timestamp: datetime | None) -> Column:
    """Return an ISO 8601 literal for `timestamp`, or for the current time if it is None.

    Spark can cast the literal to either timestamp type without using the session time zone.
    """
    timestamp = timestamp or datetime.now().astimezone().replace(microsecond=0)
    if timestamp.tzinfo is None:
        raise ValueError(f"The time {timestamp} needs a time zone")
    return F.lit(timestamp.isoformat())
