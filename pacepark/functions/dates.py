"""Date helpers shared by the calendar, streak and weekly operators.

All of them are built-in Spark expressions. Weeks run Monday to Sunday;
``dayofweek`` numbers Sunday 1 to Saturday 7.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock (TIMESTAMP_NTZ) value; no zone involved."""
    return F.to_date(_col(ts))


def monday(day: Column | str) -> Column:
    """Monday of the Monday-to-Sunday week holding ``day``."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def month_start_instant(ts: Column | str) -> Column:
    """First instant of the month of a TIMESTAMP, in the session zone (UTC)."""
    return F.date_trunc("month", _col(ts))


def month_start_date(ts: Column | str) -> Column:
    """First day of the month of a TIMESTAMP, in the session zone (UTC)."""
    return F.trunc(F.to_date(_col(ts)), "month")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
