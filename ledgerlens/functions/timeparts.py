"""UTC calendar parts of a timestamp, independent of the session time zone.

Spark's ``hour``, ``dayofweek`` and ``to_date`` read a timestamp in the
session time zone. Reports here are defined in UTC, so the parts are derived
from the epoch microseconds with integer arithmetic instead; the result is the
same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Full English weekday names, Monday first (ISO order).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: int) -> Column:
    # Exact floor division of a bigint by a positive constant.
    return (a - F.pmod(a, F.lit(b))) / F.lit(b)


def utc_day_number(ts) -> Column:
    """Days since 1970-01-01 (UTC) of a timestamp, as bigint."""
    us = F.unix_micros(_col(ts))
    return F.floor(_floor_div(us, MICROS_PER_DAY)).cast("bigint")


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour of day, 0-23, as int."""
    us = F.unix_micros(_col(ts))
    return F.floor(F.pmod(us, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_weekday(ts) -> Column:
    """ISO weekday of the UTC date, 1 for Monday to 7 for Sunday, as int."""
    # 1970-01-01 was a Thursday (ISO 4).
    return (F.pmod(utc_day_number(ts) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def utc_day_name(ts) -> Column:
    """Full English weekday name of the UTC date."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(_col(ts).isNotNull(), F.element_at(names, utc_weekday(ts)))


def utc_month(ts) -> Column:
    """UTC month, 1-12, as int."""
    return F.month(utc_date(ts)).cast("int")


def whole_days_between(earlier, later) -> Column:
    """Whole elapsed 24-hour periods from ``earlier`` to ``later``, rounded down, as bigint."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(_floor_div(diff, MICROS_PER_DAY)).cast("bigint")
