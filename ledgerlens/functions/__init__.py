"""Column-level helpers built only from Spark's built-in functions."""

from ledgerlens.functions.columns import clean_double, is_missing, wilson_bounds
from ledgerlens.functions.timeparts import (
    WEEKDAY_NAMES,
    utc_date,
    utc_day_name,
    utc_hour,
    utc_month,
    utc_weekday,
    whole_days_between,
)

__all__ = [
    "WEEKDAY_NAMES",
    "clean_double",
    "is_missing",
    "utc_date",
    "utc_day_name",
    "utc_hour",
    "utc_month",
    "utc_weekday",
    "whole_days_between",
    "wilson_bounds",
]
