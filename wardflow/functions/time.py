"""Time arithmetic on timestamp_ntz columns, kept inside Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SECONDS_PER_DAY = 86400.0
DAYS_PER_YEAR = 365.242


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start, end) -> Column:
    """end − start in seconds (null if either is null)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 1e6


def days_between(start, end) -> Column:
    return seconds_between(start, end) / SECONDS_PER_DAY


def hours_between(start, end) -> Column:
    return seconds_between(start, end) / 3600.0


def age_years(birth, at) -> Column:
    """Fractional age: seconds from birth to `at` / 86400 / 365.242."""
    return seconds_between(birth, at) / SECONDS_PER_DAY / DAYS_PER_YEAR


def calendar_years(birth, at) -> Column:
    """Difference of calendar years, as a year-boundary count."""
    return F.year(_col(at)) - F.year(_col(birth))


def shift_hours(ts, hours: float) -> Column:
    return F.timestamp_add("SECOND", F.lit(int(round(hours * 3600))), _col(ts))


def shift_days(ts, days: float) -> Column:
    return shift_hours(ts, days * 24)
