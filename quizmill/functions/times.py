"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``timestampdiff`` and Python ``datetime`` literals all apply a time zone conversion,
which shifts values that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_sub,
    lit,
    localtimestamp,
    make_dt_interval,
    weekday,
)


def timestamp_or_now(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal, or the query time if it is ``None``."""
    if timestamp is None:
        return localtimestamp()
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed seconds from ``start`` to ``end``, truncating fractions."""
    return (end - start).cast("bigint")


def _with_time_of_day(timestamp: Column, hour: Column, minute: Column) -> Column:
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour, mins=minute)


def start_of_minute(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the minute."""
    return _with_time_of_day(timestamp, F.hour(timestamp), F.minute(timestamp))


def start_of_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return _with_time_of_day(timestamp, F.hour(timestamp), lit(0))


def start_of_week(timestamp: Column) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    day = timestamp.cast("date")
    return date_sub(day, weekday(day))
