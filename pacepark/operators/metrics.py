"""Dashboard counters, trends, filters and chart series over current activities.

Every function takes the activities DataFrame and returns a DataFrame; none
collects. Aggregates are partial on the map side and final after one
shuffle on the (small) grouping key, so a hot athlete or type costs no more
than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacepark.functions.dates import local_date, monday, month_start_date, month_start_instant


# Filters -------------------------------------------------------------------


def filter_type(activities: DataFrame, activity_type: str) -> DataFrame:
    """Activities whose ``type`` equals ``activity_type`` exactly."""
    return activities.where(F.col("type") == F.lit(activity_type))


def local_range_predicate(start: dt.date, end: dt.date) -> Column:
    """Local start on whole days ``start`` to ``end`` inclusive."""
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    c = F.col("start_date_local")
    return (c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz"))


def filter_date_range(activities: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Activities whose local start falls on days ``start``..``end``."""
    return activities.where(local_range_predicate(start, end))


# Counters -----------------------------------------------------------------


def _counters() -> list[Column]:
    return [
        F.count("id").alias("total_activities"),
        F.sum("distance").alias("total_distance"),
        F.max("average_speed").alias("max_average_speed"),
    ]


def total_activities(activities: DataFrame) -> DataFrame:
    return activities.agg(F.count("id").alias("total_activities"))


def total_distance(activities: DataFrame) -> DataFrame:
    return activities.agg(F.sum("distance").alias("total_distance"))


def max_average_speed(activities: DataFrame) -> DataFrame:
    return activities.agg(F.max("average_speed").alias("max_average_speed"))


def dashboard_counters(activities: DataFrame) -> DataFrame:
    """Count, distance and top speed in one pass."""
    return activities.agg(*_counters())


def athlete_totals(activities: DataFrame) -> DataFrame:
    return activities.groupBy("athlete_id").agg(*_counters())


# Monthly trends -----------------------------------------------------------


def monthly_distance(activities: DataFrame) -> DataFrame:
    """Distance per UTC month of ``start_date``."""
    return activities.groupBy(month_start_instant("start_date").alias("month")).agg(
        F.sum("distance").alias("total_distance")
    )


def monthly_average_speed(activities: DataFrame) -> DataFrame:
    """Unweighted mean of ``average_speed`` per UTC month."""
    return activities.groupBy(month_start_instant("start_date").alias("month")).agg(
        F.avg("average_speed").alias("average_speed")
    )


def athlete_monthly_distance(activities: DataFrame) -> DataFrame:
    return activities.groupBy("athlete_id", month_start_instant("start_date").alias("month")).agg(
        F.sum("distance").alias("total_distance"),
        F.avg("average_speed").alias("average_speed"),
        F.count(F.lit(1)).alias("activities"),
    )


def monthly_distance_by_type(activities: DataFrame) -> DataFrame:
    return activities.groupBy("type", month_start_instant("start_date").alias("month")).agg(
        F.sum("distance").alias("total_distance"),
        F.count(F.lit(1)).alias("activities"),
    )


# Facets -------------------------------------------------------------------


def type_facet(activities: DataFrame, predicate: Column) -> DataFrame:
    """Each ``type`` with how many rows meet ``predicate`` (zero counts kept)."""
    return activities.groupBy("type").agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias("n"))


def date_facet(activities: DataFrame, predicate: Column) -> DataFrame:
    """Each ``start_date_local`` with how many rows meet ``predicate``."""
    return activities.groupBy("start_date_local").agg(
        F.count_if(F.coalesce(predicate, F.lit(False))).alias("n")
    )


# Chart series -------------------------------------------------------------


def pairs(activities: DataFrame, x: str, y: str) -> DataFrame:
    """Unaggregated ``(id, x, y)`` rows for a scatter chart."""
    return activities.select("id", x, y)


# Training load, leaderboards and bests ------------------------------------


def weekly_training_load(activities: DataFrame) -> DataFrame:
    """Per athlete and local Monday week: count, active days, distance, time."""
    day = local_date("start_date_local")
    rows = activities.where(
        F.col("athlete_id").isNotNull() & F.col("start_date_local").isNotNull()
    ).select("athlete_id", day.alias("day"), "distance", "moving_time")
    return rows.groupBy("athlete_id", monday("day").alias("week_start")).agg(
        F.count(F.lit(1)).alias("activities"),
        F.count_distinct("day").cast("int").alias("active_days"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("distance_km"),
        F.coalesce(F.sum("moving_time"), F.lit(0.0)).alias("moving_minutes"),
    )


def monthly_leaderboard(activities: DataFrame, top: int = 10) -> DataFrame:
    """Top ``top`` athletes by distance per UTC month and type."""
    rows = activities.where(
        F.col("athlete_id").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("distance").isNotNull()
    )
    totals = rows.groupBy(
        month_start_date("start_date").alias("month"), "type", "athlete_id"
    ).agg(F.sum("distance").alias("distance_km"))
    w = Window.partitionBy("month", "type").orderBy(F.desc("distance_km"), F.asc("athlete_id"))
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("month", "type", F.col("rank").cast("int"), "athlete_id", "distance_km")


def personal_bests(activities: DataFrame) -> DataFrame:
    """Per athlete and sport type: longest distance and time, fastest speed.

    ``max_by`` over a struct ordering picks the holding activity in the same
    aggregate: larger value first, then earlier start, then smaller id.
    """
    rows = activities.where(F.col("athlete_id").isNotNull())

    def best(value: str) -> Column:
        # Non-null values only; ties: earliest start (NULL last), then smallest id.
        key = F.struct(
            F.col(value),
            F.col("start_date").isNotNull(),
            -F.unix_micros("start_date"),
            -F.col("id"),
        )
        return F.max(F.when(F.col(value).isNotNull(), F.struct(key.alias("k"), F.col("id").alias("id"))))

    agg = rows.groupBy("athlete_id", "sport_type").agg(
        best("distance").alias("_d"),
        F.max("moving_time").alias("longest_minutes"),
        best("average_speed").alias("_s"),
    )
    return agg.select(
        "athlete_id",
        "sport_type",
        F.col("_d.k").getField("distance").alias("longest_km"),
        F.col("_d.id").alias("longest_id"),
        "longest_minutes",
        F.col("_s.k").getField("average_speed").alias("fastest_speed"),
        F.col("_s.id").alias("fastest_id"),
    )


# Approximate statistics ---------------------------------------------------


def approx_active_athletes_by_month(activities: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct athletes per UTC month."""
    rows = activities.where(F.col("athlete_id").isNotNull() & F.col("start_date").isNotNull())
    return rows.groupBy(month_start_date("start_date").alias("month")).agg(
        F.approx_count_distinct("athlete_id", rsd).cast("double").alias("active_athletes")
    )


def speed_percentiles_by_type(activities: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of average speed per type."""
    rows = activities.where(F.col("average_speed").isNotNull())
    return rows.groupBy("type").agg(
        F.count(F.lit(1)).alias("activities"),
        F.percentile_approx("average_speed", 0.5, accuracy).alias("p50_speed"),
        F.percentile_approx("average_speed", 0.9, accuracy).alias("p90_speed"),
    )
