"""Date keys.

A date key is a Julian day number: the date is 1970-01-01 plus
(key - 2440588) days, so 1998-01-01 is 2450815.  Filters on calendar ranges
are written as ranges of keys, so Parquet row-group statistics and partition
directories prune them before any row is read.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

JULIAN_OFFSET = 2440588
_EPOCH = _dt.date(1970, 1, 1)


def key_of(day: _dt.date | str) -> int:
    """Date key of a calendar day."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return (day - _EPOCH).days + JULIAN_OFFSET


def year_bounds(year: int) -> tuple[int, int]:
    """First and last date key of a calendar year."""
    return key_of(_dt.date(year, 1, 1)), key_of(_dt.date(year, 12, 31))


def key_to_date(key: Column | str) -> Column:
    """Date column from a date-key column."""
    k = F.col(key) if isinstance(key, str) else key
    return F.date_from_unix_date((k - F.lit(JULIAN_OFFSET)).cast("int"))


def date_to_key(day: Column | str) -> Column:
    """Date-key column (int) from a date column."""
    d = F.col(day) if isinstance(day, str) else day
    return (F.unix_date(d) + F.lit(JULIAN_OFFSET)).cast("int")


def key_year(key: Column | str) -> Column:
    return F.year(key_to_date(key))


def key_month(key: Column | str) -> Column:
    return F.month(key_to_date(key))
