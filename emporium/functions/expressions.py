"""Built-in Spark column expressions for durations, dates, keys and distances.

All of them compile to JVM expressions inside whole-stage code generation; none
calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL part of a surrogate key (the common
# warehouse-modelling convention for generated keys).
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"

EARTH_RADIUS_KM = 6371.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_hours(start: str | Column, end: str | Column) -> Column:
    """Whole hours elapsed from ``start`` to ``end``, truncated toward zero.

    Negative when ``end`` is earlier; NULL when either side is NULL.
    """
    return F.timestamp_diff("HOUR", _col(start), _col(end))


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour days elapsed from ``start`` to ``end``, truncated toward zero.

    23:30 to 00:10 the next day is 0, and 36 hours early is -1. Relies on the
    UTC session zone pinned by :func:`emporium.session.configure`.
    """
    return F.timestamp_diff("DAY", _col(start), _col(end))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(_col(ts))


def year_month(ts: str | Column) -> Column:
    """'YYYY-MM' of an instant in UTC."""
    return F.date_format(_col(ts), "yyyy-MM")


def surrogate_key(*parts: str | Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts replaced.

    ``concat_ws`` would silently skip NULLs, so every part is coalesced first.
    """
    texts = [F.coalesce(_col(p).cast("string"), F.lit(NULL_KEY_TOKEN)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def non_null_count(*cols: str | Column) -> Column:
    """How many of ``cols`` are not NULL in a row."""
    total = F.lit(0)
    for c in cols:
        total = total + F.when(_col(c).isNotNull(), 1).otherwise(0)
    return total


def haversine_km(lat1: str | Column, lng1: str | Column, lat2: str | Column, lng2: str | Column) -> Column:
    """Great-circle distance in km between two points on a sphere of radius 6371 km."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlng = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
