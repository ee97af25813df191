"""UTC day and week helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# The epoch was a Thursday, so its week began three days earlier.
_EPOCH_WEEKDAY = 3


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def day_number(timestamp_column: str) -> Column:
    """Return the number of whole UTC days since the Unix epoch."""
    return floor_div(F.unix_micros(timestamp_column), MICROS_PER_DAY).cast("int")


def week_start_day_number(timestamp_column: str) -> Column:
    """Return the ``day_number`` of the Monday that starts the timestamp's UTC week."""
    epoch_day = day_number(timestamp_column)
    return epoch_day - F.pmod(epoch_day + _EPOCH_WEEKDAY, F.lit(7))


def day_start_timestamp(epoch_day: Column) -> Column:
    """Convert days since the Unix epoch to a timestamp at midnight UTC."""
    return F.timestamp_micros(epoch_day.cast("bigint") * MICROS_PER_DAY)


def utc_day(timestamp_column: str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(day_number(timestamp_column))


def utc_week(timestamp_column: str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    return F.date_from_unix_date(week_start_day_number(timestamp_column))
