"""Calendar arithmetic on date and timestamp_ntz columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    convert_timezone,
    dayofmonth,
    hour,
    inline,
    last_day,
    lit,
    minute,
    month,
    struct,
    to_date,
    trunc,
    unix_date,
    year,
)

from forecourt.functions.logic import ColumnOrName, as_column

LOCAL_TIMEZONE = "America/Mexico_City"
GRAINS = ("month", "week")
MINUTES_PER_DAY = 1440


def to_local_time(utc_ts: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local wall-clock time."""
    return convert_timezone(lit("UTC"), lit(LOCAL_TIMEZONE), utc_ts)


def to_local_date(utc_ts: ColumnOrName) -> Column:
    """Convert a UTC timestamp to a local date."""
    return to_date(to_local_time(utc_ts))


def truncate_to_month(ts: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(ts, "month")


def truncate_to_week(ts: ColumnOrName) -> Column:
    """Return the first day of the week (Monday)."""
    return trunc(ts, "week")


def explode_grains(day: ColumnOrName) -> Column:
    """Explode a date into ``grain`` and ``period_start`` rows, one each for its month and week."""
    periods = [
        struct(lit(grain).alias("grain"), trunc(day, grain).alias("period_start"))
        for grain in GRAINS
    ]
    return inline(array(*periods))


def days_in_month(day: ColumnOrName) -> Column:
    """Return the number of calendar days in the month."""
    return dayofmonth(last_day(day))


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def day_bit(day: ColumnOrName) -> Column:
    """Encode the day of the month as a single-bit integer mask.

    Aggregating with ``bit_or`` and applying ``bit_count`` gives an exact count of distinct days in
    a month, using a fixed-size buffer and avoiding the extra shuffle of ``count_distinct``.
    """
    return call_function("shiftleft", lit(1), dayofmonth(day) - 1)


def fractional_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional days between two timestamps, each truncated to the minute."""
    return (_to_epoch_minutes(end) - _to_epoch_minutes(start)) / MINUTES_PER_DAY


def _to_epoch_minutes(ts: ColumnOrName) -> Column:
    epoch_days = unix_date(to_date(ts)).cast("bigint")
    return epoch_days * MINUTES_PER_DAY + hour(ts) * 60 + minute(ts)


def descending_time_key(ts: ColumnOrName) -> Column:
    """Return a sort key that puts the latest timestamp first in ascending order."""
    return lit("1970-01-01").cast("timestamp_ntz") - as_column(ts)
