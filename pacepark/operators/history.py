"""Profiles over time: dated versions, and the profile known when an activity started.

Both read typed profile snapshots, one per athlete and run date
(:func:`pacepark.operators.cleanse.latest_profiles_by_run`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacepark.schemas import PROFILE_FIELDS

# A version ends when one of these changes. Every edit of a profile moves updated_at, so it isn't one.
VERSION_FIELDS = tuple(f.name for f in PROFILE_FIELDS if f.name not in ("id", "updated_at"))
_WEEK_MICROS = 7 * 86_400_000_000


def profile_history(snapshots: DataFrame, fields: Sequence[str] = VERSION_FIELDS) -> DataFrame:
    """Dated versions of every profile: runs of consecutive snapshots that agree in all ``fields``.

    A version is valid from its first snapshot to the day before the next
    version; the last one is open (NULL). Values that come back make a new
    version. One sort per athlete does it all: only the first snapshot of each
    version is kept, and its distance to the next one is the number of snapshots.
    """
    by_date = Window.partitionBy("id").orderBy("run_date")
    before = F.lag(F.struct(*fields)).over(by_date)
    marked = snapshots.select(
        "id", "run_date", *fields,
        before.alias("_before"),
        F.row_number().over(by_date).alias("_place"),
        F.count(F.lit(1)).over(Window.partitionBy("id")).alias("_all"),
    )
    changed = F.col("_before").isNull()
    for name in fields:
        changed = changed | ~F.col(name).eqNullSafe(F.col(f"_before.{name}"))
    return marked.where(changed).select(
        "id",
        F.row_number().over(by_date).alias("version_no"),
        F.col("run_date").alias("valid_from"),
        F.date_sub(F.lead("run_date").over(by_date), 1).alias("valid_to"),
        (F.coalesce(F.lead("_place").over(by_date), F.col("_all") + 1) - F.col("_place")).alias("snapshots"),
        *fields,
    )


def _week(instant: Column) -> Column:
    """A number that grows by one every seven days."""
    return F.floor(F.unix_micros(instant) / F.lit(_WEEK_MICROS))


def profile_at_start(activities: DataFrame, snapshots: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Every activity with ``fields`` of its athlete's newest snapshot fetched up to its start.

    Activities meet snapshots by an equality join on (athlete, week): each week
    lists the snapshots fetched in it and the last one from before. So an
    activity is compared with a handful of snapshots however long the history
    is, and an athlete with many activities is split by week. Activities without
    a start or an earlier snapshot keep NULL fields.
    """
    week = _week(F.col("start_date"))
    taken = F.struct("run_time", "run_date", *fields)
    fetched = (
        snapshots.where(F.col("run_time").isNotNull())
        .groupBy(F.col("id").alias("_athlete"), _week(F.col("run_time")).alias("_week"))
        .agg(F.collect_list(taken).alias("_taken"), F.max(taken).alias("_last"))
    )
    active = activities.select(F.col("athlete_id").alias("_athlete"), week.alias("_week")).dropna().distinct()
    weeks = fetched.join(active, ["_athlete", "_week"], "full")
    earlier = Window.partitionBy("_athlete").orderBy("_week").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.last("_last", ignorenulls=True).over(earlier)
    known = weeks.select(
        "_athlete", "_week",
        F.concat(F.array_compact(F.array(carried)), F.coalesce("_taken", F.array())).alias("_known"),
    )
    joined = activities.select("id", "athlete_id", "start_date", week.alias("_at")).join(
        known, (F.col("athlete_id") == F.col("_athlete")) & (F.col("_at") == F.col("_week")), "left"
    )
    in_time = F.array_max(F.filter("_known", lambda s: s["run_time"] <= F.col("start_date")))
    return joined.withColumn("_found", in_time).select(
        "id", "athlete_id", "start_date", F.col("_found.run_time").alias("profile_run_time"),
        *[F.col(f"_found.{name}").alias(name) for name in fields],
    )
