"""The calendar dimension: one row per day with its date attributes.

The date spine is ``explode(sequence(start, end))``, so it is generated on the
executors; its size is fixed by the date range, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def calendar_days(start: Column, end: Column, anchor: DataFrame) -> DataFrame:
    """One ``cal_date`` row per day from ``start`` to ``end``, both included.

    ``anchor`` is a one-row DataFrame the bound expressions are evaluated on;
    an empty range (``start`` after ``end``) gives no rows.
    """
    bounded = anchor.select(start.alias("_s"), end.alias("_e")).where(F.col("_s") <= F.col("_e"))
    return bounded.select(F.explode(F.sequence("_s", "_e")).alias("cal_date"))


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day between two fixed dates, both included."""
    anchor = spark.range(1)
    return calendar_days(F.lit(start), F.lit(end), anchor)


def with_attributes(days: DataFrame, start: dt.date | Column) -> DataFrame:
    """Add the calendar attributes and an id counting days from ``start`` (1-based).

    The id is computed from the date itself, so it needs no window or
    sequential numbering and stays the same whichever rows are generated.
    """
    d = F.col("cal_date")
    dow = F.dayofweek(d)
    first = start if isinstance(start, Column) else F.lit(start)
    return days.select(
        (F.datediff(d, first) + 1).cast("bigint").alias("id"),
        d,
        F.dayofmonth(d).alias("cal_day"),
        F.month(d).alias("cal_month"),
        F.year(d).alias("cal_year"),
        dow.alias("cal_day_of_week"),
        F.date_format(d, "EEE").alias("cal_day_name"),
        F.weekofyear(d).alias("cal_week_of_year"),
        F.date_format(d, "MMM").alias("cal_month_name"),
        F.quarter(d).alias("cal_quarter"),
        dow.isin(1, 7).alias("is_weekend"),
        F.last_day(d).alias("last_day_of_month"),
    )


def calendar_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """The calendar table from ``start`` to ``end``; ids count days from ``start``."""
    return with_attributes(date_spine(spark, start, end), start)
