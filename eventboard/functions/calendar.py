"""UTC calendar arithmetic on instants.

Truncation and weekday are computed from epoch microseconds, so results are
the UTC calendar whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(F.floor(micros / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def utc_day_start(ts: Column) -> Column:
    """The instant truncated to its UTC day (as a timestamp)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(F.floor(micros / _MICROS_PER_DAY) * _MICROS_PER_DAY)


def utc_unix_day(ts: Column) -> Column:
    """Days since 1970-01-01 of the instant's UTC date."""
    return F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(utc_unix_day(ts))


def utc_hour(ts: Column) -> Column:
    """Hour of the UTC day, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(ts) / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_minute(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / 60_000_000), F.lit(60)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """Weekday of the UTC date: 0 for Monday to 6 for Sunday (1970-01-01 was a Thursday)."""
    return F.pmod(utc_unix_day(ts) + F.lit(3), F.lit(7)).cast("int")


def day_type(weekday: Column) -> Column:
    """'weekday' Monday to Friday, 'saturday', 'sunday'."""
    return (F.when(weekday == 5, F.lit("saturday"))
            .when(weekday == 6, F.lit("sunday"))
            .when(weekday.isNotNull(), F.lit("weekday")))


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, microseconds included."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def millis_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def timestamp_to_millis(ts: Column) -> Column:
    """Epoch milliseconds of an instant, rounded half to even."""
    return F.bround(F.unix_micros(ts) / F.lit(1000.0)).cast("long")
