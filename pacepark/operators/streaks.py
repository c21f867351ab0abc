"""Activity streaks: runs of activity unbroken by a fully missed week.

Everything starts by collapsing activities to one row per (athlete, local
day) with its count and distance. A day-level table is bounded by the span
of time, not by the number of activities, so an account that owns a third of
all rows still yields at most one row per day, and every later window and
join works on that small table.

Two week definitions are offered:

* **Monday weeks** (``iso_*``): gaps-and-islands over Monday-to-Sunday weeks.
  One ``lag`` window per athlete marks where a new island starts; no
  calendar table and no range join are needed.
* **Calendar keys** (``calendar_*``): weeks keyed by (calendar year, ISO week
  number) as the original dashboard does, where a key can hold days from
  both ends of a year. Missed keys are found from a day spine over each
  athlete's span, and interval totals need a range join, which is written
  with the athlete as an equality key so Spark plans a hash or sort-merge
  join rather than a nested loop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacepark.functions.dates import local_date, monday
from pacepark.operators.calendar import calendar_days

CALENDAR_START = dt.date(2024, 1, 1)
_GROUP = "_group"


def day_totals(activities: DataFrame, by: Sequence[str] = ("athlete_id",)) -> DataFrame:
    """One row per group and local day: activity count and distance sum.

    Rows without a local start (or without a group key) are left out.
    """
    keep = F.col("start_date_local").isNotNull()
    for c in by:
        keep = keep & F.col(c).isNotNull()
    rows = activities.where(keep).select(*by, local_date("start_date_local").alias("day"), "distance")
    return rows.groupBy(*by, "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("distance").alias("km")
    )


def activity_span(activities: DataFrame) -> DataFrame:
    """First and last activity date per athlete, with calendar year and ISO week."""
    days = day_totals(activities)
    span = days.groupBy("athlete_id").agg(
        F.min("day").alias("first_activity"), F.max("day").alias("last_activity")
    )
    return span.select(
        "athlete_id",
        "first_activity",
        F.year("first_activity").alias("first_year"),
        F.weekofyear("first_activity").alias("first_week"),
        "last_activity",
        F.year("last_activity").alias("last_year"),
        F.weekofyear("last_activity").alias("last_week"),
    )


def _spans(days: DataFrame, by: Sequence[str]) -> DataFrame:
    return days.groupBy(*by).agg(F.min("day").alias("first"), F.max("day").alias("last"))


def missed_days(activities: DataFrame) -> DataFrame:
    """Every day between an athlete's first and last activity with no activity."""
    days = day_totals(activities)
    spine = _spans(days, ["athlete_id"]).select(
        "athlete_id", F.explode(F.sequence("first", "last")).alias("cal_date")
    )
    idle = spine.join(
        days.select("athlete_id", F.col("day").alias("cal_date")),
        ["athlete_id", "cal_date"],
        "left_anti",
    )
    return idle.select(
        "athlete_id",
        "cal_date",
        F.year("cal_date").alias("cal_year"),
        F.weekofyear("cal_date").alias("cal_week_of_year"),
        F.dayofweek("cal_date").alias("cal_day_of_week"),
    )


# Monday weeks --------------------------------------------------------------


def _week_islands(activities: DataFrame) -> DataFrame:
    """Per athlete, one row per island of consecutive active Monday weeks."""
    days = day_totals(activities)
    weeks = days.groupBy("athlete_id", monday("day").alias("week")).agg(
        F.sum("n").alias("n"), F.sum("km").alias("km"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
    )
    by_week = Window.partitionBy("athlete_id").orderBy("week")
    gap = F.datediff("week", F.lag("week").over(by_week))
    starts = weeks.withColumn("_new", F.when(gap.isNull() | (gap > 7), 1).otherwise(0))
    numbered = starts.withColumn(
        "island", F.sum("_new").over(by_week.rowsBetween(Window.unboundedPreceding, 0))
    )
    islands = numbered.groupBy("athlete_id", "island").agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.count(F.lit(1)).alias("weeks"),
        F.sum("n").alias("no_of_activities"),
        F.sum("km").alias("km"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    per_athlete = Window.partitionBy("athlete_id")
    last_island = F.max("island").over(per_athlete)
    return islands.select(
        "*",
        F.when(F.col("island") == 1, F.col("first_day"))
        .otherwise(F.date_sub("first_week", 1))
        .alias("streak_start_date"),
        F.when(F.col("island") == last_island, F.col("last_day"))
        .otherwise(F.date_add("last_week", 7))
        .alias("streak_end_date"),
        (F.col("island") == last_island).alias("is_last"),
    )


def iso_streaks(activities: DataFrame) -> DataFrame:
    """Every Monday-week streak per athlete with its count and distance.

    Neighbouring islands are separated by at least one empty week, so the
    Sunday before and the Monday after an island hold no activity and an
    island's own totals are the totals over its reported bounds.
    """
    islands = _week_islands(activities)
    return islands.select(
        "athlete_id",
        "streak_start_date",
        "streak_end_date",
        "no_of_activities",
        F.round("km", 2).alias("total_distance_covered"),
    )


def iso_top_streaks(activities: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` streaks per athlete with the most activities, ranked."""
    streaks = iso_streaks(activities)
    w = Window.partitionBy("athlete_id").orderBy(
        F.desc("no_of_activities"), F.asc("streak_start_date")
    )
    ranked = streaks.withColumn("streak_rank", F.row_number().over(w)).where(
        F.col("streak_rank") <= top
    )
    return ranked.select(
        "athlete_id", "streak_start_date", "streak_end_date", "no_of_activities",
        "total_distance_covered", F.col("streak_rank").cast("int"),
    )


def current_streaks(activities: DataFrame) -> DataFrame:
    """Each athlete's latest streak, the one that holds their last activity."""
    islands = _week_islands(activities).where("is_last")
    return islands.select(
        "athlete_id",
        "streak_start_date",
        F.col("last_day").alias("last_activity_date"),
        F.col("weeks").cast("int").alias("weeks"),
        "no_of_activities",
        F.round("km", 2).alias("total_distance_covered"),
    )


def missed_weeks(activities: DataFrame) -> DataFrame:
    """Empty Monday weeks strictly between an athlete's first and last active week."""
    days = day_totals(activities)
    active = days.select("athlete_id", monday("day").alias("week_start_date")).distinct()
    spans = active.groupBy("athlete_id").agg(
        F.min("week_start_date").alias("first"), F.max("week_start_date").alias("last")
    )
    spine = spans.where(F.datediff("last", "first") > 7).select(
        "athlete_id",
        F.explode(
            F.sequence(F.date_add("first", 7), F.date_sub("last", 7), F.expr("INTERVAL 7 DAYS"))
        ).alias("week_start_date"),
    )
    idle = spine.join(active, ["athlete_id", "week_start_date"], "left_anti")
    return idle.select(
        "athlete_id", "week_start_date", F.date_add("week_start_date", 6).alias("week_end_date")
    )


# Calendar keys -------------------------------------------------------------


def _key(day: Column) -> list[Column]:
    return [F.year(day).alias("cal_year"), F.weekofyear(day).alias("cal_week_of_year")]


def calendar_intervals(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Streak intervals per group from day totals, with calendar-keyed weeks.

    A key (calendar year, ISO week) is missed when exactly seven of its
    calendar days (from 2024-01-01) lie in the group's span without activity.
    Missed keys and the two span markers are ordered by key; each boundary's
    end paired with the next boundary's start is an interval.
    """
    spans = _spans(days, by)
    spine = spans.select(*by, F.explode(F.sequence("first", "last")).alias("day")).where(
        F.col("day") >= F.lit(CALENDAR_START)
    )
    idle = spine.join(days.select(*by, "day"), [*by, "day"], "left_anti")
    missed = (
        idle.groupBy(*by, *_key(F.col("day")))
        .agg(F.count(F.lit(1)).alias("idle"))
        .where(F.col("idle") == 7)
        .drop("idle")
    )
    # Bounds of every key over the calendar: a handful of rows per year, a
    # size fixed by the date range, not by the data.
    last_year = spans.agg(F.max("last").alias("m"))
    cal = calendar_days(F.lit(CALENDAR_START), F.make_date(F.year("m"), F.lit(12), F.lit(31)), last_year)
    bounds = cal.groupBy(*_key(F.col("cal_date"))).agg(
        F.min("cal_date").alias("start"), F.max("cal_date").alias("end")
    )
    missed_bounds = missed.join(F.broadcast(bounds), ["cal_year", "cal_week_of_year"]).select(
        *by, "cal_year", "cal_week_of_year", "start", "end", F.lit(1).alias("_tie")
    )
    first_marker = spans.select(
        *by, *_key(F.col("first")), F.lit(None).cast("date").alias("start"),
        F.col("first").alias("end"), F.lit(0).alias("_tie"),
    )
    last_marker = spans.select(
        *by, *_key(F.col("last")), F.col("last").alias("start"),
        F.lit(None).cast("date").alias("end"), F.lit(2).alias("_tie"),
    )
    boundaries = missed_bounds.unionByName(first_marker).unionByName(last_marker)
    order = Window.partitionBy(*by).orderBy("cal_year", "cal_week_of_year", "_tie")
    paired = boundaries.select(
        *by,
        F.col("end").alias("streak_start_date"),
        F.lead("start").over(order).alias("streak_end_date"),
    )
    return paired.where(
        F.col("streak_start_date").isNotNull() & F.col("streak_end_date").isNotNull()
    ).distinct()


def interval_totals(intervals: DataFrame, days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Activity count and rounded distance of the days inside each interval.

    Intervals may overlap, so this is a range join; the group key is an
    equality condition, which keeps it a hash or sort-merge join.
    """
    d = days.alias("d")
    i = intervals.alias("i")
    cond = [F.col(f"i.{c}") == F.col(f"d.{c}") for c in by]
    cond.append(F.col("d.day").between(F.col("i.streak_start_date"), F.col("i.streak_end_date")))
    joined = i.join(d, cond, "inner")
    return joined.groupBy(*[F.col(f"i.{c}").alias(c) for c in by], "i.streak_start_date", "i.streak_end_date").agg(
        F.sum("d.n").alias("no_of_activities"),
        F.round(F.sum("d.km"), 2).alias("total_distance_covered"),
    )


def calendar_streaks(activities: DataFrame) -> DataFrame:
    """Every calendar-keyed streak per athlete."""
    days = day_totals(activities, ["athlete_id"])
    intervals = calendar_intervals(days, ["athlete_id"])
    return interval_totals(intervals, days, ["athlete_id"])


def calendar_top_streaks(activities: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` calendar-keyed streaks per athlete with the most activities, ranked."""
    order = [F.desc("no_of_activities"), F.asc("streak_start_date"), F.asc("streak_end_date")]
    rank = F.row_number().over(Window.partitionBy("athlete_id").orderBy(*order))
    return calendar_streaks(activities).withColumn("streak_rank", rank).where(F.col("streak_rank") <= top).select(
        "athlete_id", "streak_rank", "streak_start_date", "streak_end_date", "no_of_activities", "total_distance_covered"
    )


def pooled_top_streaks(activities: DataFrame, top: int = 5) -> DataFrame:
    """Top ``top`` calendar-keyed streaks over all athletes pooled.

    Pooling collapses to one row per day, a table bounded by the calendar,
    so the single group the dashboard asks for stays small.
    """
    days = day_totals(activities.withColumn(_GROUP, F.lit(0)), [_GROUP])
    intervals = calendar_intervals(days, [_GROUP])
    totals = interval_totals(intervals, days, [_GROUP])
    ranked = totals.orderBy(
        F.desc("no_of_activities"), F.asc("streak_start_date"), F.asc("streak_end_date")
    ).limit(top)
    return ranked.select(
        "streak_start_date", "streak_end_date", "no_of_activities", "total_distance_covered"
    )
