"""Date and time arithmetic in the meters' local time. String inputs are column names or SQL.

Trip times are `timestamp_ntz`. Several built-ins (`date_trunc`, `timestampdiff`, `date_format`,
Python datetime literals) convert through the session time zone and give incorrect results around
daylight saving transitions. These expressions avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.months import Month

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MINUTES_PER_DAY = 24 * 60


def local_time(value: date) -> Column:
    """Convert a date (at midnight) or naive datetime to a `timestamp_ntz` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def minutes_interval(minutes: int) -> Column:
    """Return an interval literal for the given number of minutes."""
    return F.expr(f"INTERVAL {minutes:d} MINUTES")


def start_of_day(timestamp: str) -> Column:
    """Truncate a date or local timestamp to midnight."""
    return F.expr(f"CAST(to_date({timestamp}) AS TIMESTAMP_NTZ)")


def hour_start(timestamp: str) -> Column:
    """Truncate a local timestamp to the hour."""
    return start_of_day(timestamp) + F.expr(f"hour({timestamp}) * INTERVAL 1 HOUR")


def micros_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in microseconds, without precision loss on long intervals."""
    return ((end - start).cast("decimal(18, 6)") * MICROS_PER_SECOND).cast("long")


def days_of(month: Month) -> Column:
    """Return an array of all dates in the month."""
    return F.expr(f"sequence(DATE '{month.start}', DATE '{month.days[-1]}')")


def month_label(timestamp: str) -> Column:
    """Format a date or local timestamp as zero-padded `YYYY-MM`."""
    return F.substring_index(day_label(timestamp), "-", 2)


def day_label(timestamp: str) -> Column:
    """Format a date or local timestamp as zero-padded `YYYY-MM-DD`."""
    return F.expr(f"CAST(to_date({timestamp}) AS STRING)")
