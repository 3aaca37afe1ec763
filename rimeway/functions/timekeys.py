"""Conversions and arithmetic for date keys (YYYYMMDD) and hour keys (0-23).

Keys are taken verbatim from the weather service's timestamps. No time zone conversion is applied,
so nothing here depends on the session time zone or system clock. String arguments are column names.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    month,
    pmod,
    unix_date,
    when,
    year,
)

HOURS = range(24)

# The range of the date dimension. It also bounds every per-station or per-route hourly series.
FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2079, 12, 31)

_DATE_HOUR_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3])"
_SERVICE_TIME_PATTERN = r"^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"


def python_date_to_key(day: date) -> int:
    """Convert a Python date to a date key."""
    return day.year * 10000 + day.month * 100 + day.day


def day_before(run_date: date) -> date:
    """Return the previous day, which a run on `run_date` loads and reports on."""
    return run_date - timedelta(days=1)


def timestamp_to_date(stamp: str) -> Column:
    """Parse the date prefix of an ISO 8601 timestamp, returning null if it is invalid."""
    return expr(f"try_cast(left({stamp}, 10) as date)")


def is_calendar_stamp(stamp: str) -> Column:
    """Check that a string starts with a valid date and hour within the date dimension's range."""
    timestamp_col = col(stamp)
    return (
        timestamp_col.between(f"{FIRST_DAY}T00", f"{LAST_DAY}T24")
        & timestamp_col.rlike(_DATE_HOUR_PATTERN)
        & timestamp_to_date(stamp).isNotNull()
    )


def timestamp_to_date_key(stamp: str) -> Column:
    """Extract the date key from a timestamp that passes `is_calendar_stamp`."""
    return expr(f"try_cast(replace(left({stamp}, 10), '-') as int)")


def timestamp_to_hour_key(stamp: str) -> Column:
    """Extract the hour key from a timestamp that passes `is_calendar_stamp`."""
    return expr(f"try_cast(substring({stamp}, 12, 2) as int)")


def date_to_key(day: Column | str) -> Column:
    """Convert a date column to a date key."""
    return year(day) * 10000 + month(day) * 100 + F.day(day)


def key_to_date(datek: str) -> Column:
    """Convert a date key to a date."""
    return expr(f"make_date({datek} div 10000, {datek} div 100 % 100, {datek} % 100)")


def keys_to_epoch_hour(datek: str = "datek", timek: str = "timek") -> Column:
    """Convert date and hour keys to hours since 1970, which are consecutive across days and years."""
    return unix_date(key_to_date(datek)) * 24 + col(timek)


def epoch_hour_to_keys(
    epoch_hour: Column | str, datek: str = "datek", timek: str = "timek"
) -> list[Column]:
    """Invert `keys_to_epoch_hour`, returning date and hour keys with the given aliases."""
    epoch_hour = col(epoch_hour) if isinstance(epoch_hour, str) else epoch_hour
    day = date_from_unix_date(floor(epoch_hour / 24).cast("int"))
    return [
        date_to_key(day).alias(datek),
        pmod(epoch_hour, 24).cast("int").alias(timek),
    ]


def to_epoch_seconds(timestamp_col: str) -> Column:
    """Convert a UTC timestamp stored without a time zone to whole seconds since 1970."""
    return expr(f"timestampdiff(second, timestamp_ntz '1970-01-01', {timestamp_col})")


def service_second(clock: str) -> Column:
    """Parse `H:MM:SS` or `HH:MM:SS` as seconds into the service day, or null if malformed.

    Hours may exceed 24.
    """
    seconds_sql = f"""try_cast(substring_index({clock}, ':', 1) as int) * 3600
        + try_cast(substring({clock}, -5, 2) as int) * 60
        + try_cast(substring({clock}, -2, 2) as int)"""
    return when(col(clock).rlike(_SERVICE_TIME_PATTERN), expr(seconds_sql))


def hour_bit(timek: str = "timek") -> Column:
    """Return an hour's bit in the 24-bit mask that stores a set of one day's hours as an int."""
    return expr(f"shiftleft(1, {timek})")


def mask_to_hours(mask: str) -> Column:
    """Decode an hour bitmask into an ascending array of hours."""
    return expr(f"filter(sequence(0, 23), hour -> getbit({mask}, hour) = 1)")


def collect_hourly_array(value: str = "value", timek: str = "timek") -> Column:
    """Aggregate a day's hourly values into a 24-element array, with null for missing hours."""
    hourly_aggs = ", ".join(
        f"max(if({timek} = {hour}, {value}, null))" for hour in HOURS
    )
    return expr(f"array({hourly_aggs})")
