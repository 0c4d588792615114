"""Column expressions for timestamps, dates and times of day.

All timestamps are TIMESTAMP_NTZ so that no session time zone can shift an
hour or a calendar date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

# Placeholder for a milestone that never happened.
SENTINEL = dt.datetime(1900, 12, 31, 0, 0, 0)


def sentinel() -> Column:
    return F.lit(SENTINEL).cast("timestamp_ntz")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: Column | str, fmt: str | None = None) -> Column:
    """Text to TIMESTAMP_NTZ; NULL stays NULL and malformed text fails the job."""
    c = _c(col)
    return F.to_timestamp_ntz(c, F.lit(fmt)) if fmt else F.to_timestamp_ntz(c)


def date_parts(col: Column | str, prefix: str = "") -> list[Column]:
    """Day, month and year of a timestamp or date."""
    c = _c(col)
    return [F.dayofmonth(c).alias(f"{prefix}day"), F.month(c).alias(f"{prefix}month"),
            F.year(c).alias(f"{prefix}year")]


def time_parts(col: Column | str, prefix: str = "") -> list[Column]:
    """Hour, minute and whole second of a timestamp."""
    c = _c(col)
    return [F.hour(c).alias(f"{prefix}hour"), F.minute(c).alias(f"{prefix}minute"),
            F.second(c).alias(f"{prefix}second")]


def second_of_day(col: Column | str) -> Column:
    """Seconds since midnight, the join key of the time-of-day dimension."""
    c = _c(col)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from earlier to later, free of any time zone."""
    return F.timestamp_diff("SECOND", _c(earlier), _c(later))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed time in days as a fraction (seconds / 86400)."""
    return seconds_between(later, earlier) / F.lit(86400.0)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed time in hours as a fraction."""
    return seconds_between(later, earlier) / F.lit(3600.0)
