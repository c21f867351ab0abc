"""Training over time: fitness and fatigue by day, and recordings that overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacepark.functions.dates import local_date

# Days over which each running average forgets.
FITNESS_DAYS = 42
FATIGUE_DAYS = 7
# Days that one running sum covers; (7/6)^512 and its inverse are far from the limits of a double.
_BLOCK = 512


def _running_averages(days: DataFrame, lengths: dict[str, int]) -> DataFrame:
    """Add to (athlete_id, day, load) the running averages of ``load`` named in ``lengths``.

    An average that moves by 1/n of its distance to each day's load is the sum
    of load / n * (1 - 1/n) ** age. Within a block of days that is one window sum
    with weights counted from the block's start. What earlier blocks add is the
    same for all days of a block but for the age, so it is carried on a table of
    one row per athlete and block. All terms are positive: no digits cancel out.
    """
    number = F.unix_date("day")
    placed = days.select(
        "athlete_id", "day", "load",
        F.floor(number / F.lit(_BLOCK)).alias("block"), F.pmod(number, F.lit(_BLOCK)).alias("at"),
    )

    def left(name: str, age: Column) -> Column:
        """Share of a load that is left after ``age`` days."""
        return F.pow(F.lit(1 - 1 / lengths[name]), age)

    blocks = placed.groupBy("athlete_id", "block").agg(
        *[F.sum(F.col("load") / n * left(name, _BLOCK - F.col("at"))).alias(name) for name, n in lengths.items()]
    )
    earlier = Window.partitionBy("athlete_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def carry(name: str) -> Column:
        """What all earlier blocks leave at the start of this one."""
        return F.aggregate(
            "_earlier", F.lit(0.0), lambda total, b: total + b[name] * left(name, _BLOCK * (F.col("block") - 1 - b["block"]))
        ).alias(f"_{name}")

    carried = blocks.withColumn("_earlier", F.collect_list(F.struct("block", *lengths)).over(earlier)).select(
        "athlete_id", "block", *map(carry, lengths)
    )
    so_far = Window.partitionBy("athlete_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(carried, ["athlete_id", "block"]).select(
        "athlete_id", "day", "load",
        *[
            ((F.sum(F.col("load") / n * left(name, -F.col("at"))).over(so_far) + F.col(f"_{name}")) * left(name, F.col("at"))).alias(name)
            for name, n in lengths.items()
        ],
    )


def fitness_and_fatigue(activities: DataFrame) -> DataFrame:
    """Each athlete's load, fitness and fatigue on every day from the first activity to the last.

    Both are running averages of daily moving minutes that start at 0. They are
    computed on days with activity; the rest days up to the next one follow from
    the last value, so no calendar is joined. Rows without an athlete or a local
    start are left out.
    """
    rows = activities.where(F.col("athlete_id").isNotNull() & F.col("start_date_local").isNotNull())
    days = rows.groupBy("athlete_id", local_date("start_date_local").alias("day")).agg(
        F.coalesce(F.sum("moving_time"), F.lit(0.0)).alias("load")
    )
    lengths = {"fitness": FITNESS_DAYS, "fatigue": FATIGUE_DAYS}
    active = _running_averages(days, lengths)
    next_day = F.lead("day").over(Window.partitionBy("athlete_id").orderBy("day"))
    rest = F.coalesce(F.datediff(next_day, "day") - 1, F.lit(0))
    every = active.withColumn("_rest", rest).select("*", F.explode(F.sequence(F.lit(0), "_rest")).alias("_age"))
    return every.select(
        "athlete_id",
        F.date_add("day", F.col("_age")).alias("day"),
        F.when(F.col("_age") == 0, F.col("load")).otherwise(0.0).alias("load"),
        *[(F.col(name) * F.pow(F.lit(1 - 1 / n), F.col("_age"))).alias(name) for name, n in lengths.items()],
    )


def overlapping_recordings(activities: DataFrame) -> DataFrame:
    """Activities that overlap others of their athlete, with bounds and size of their group.

    A group is a chain of overlaps; activities that only touch don't overlap. A
    group starts where an activity begins at or after the latest end of all
    earlier ones. That latest end is a running maximum within (athlete, day) plus
    one carried value per day, so a busy athlete is split over days. Rows without
    an athlete, a start or a positive duration are left out.
    """
    # try_: durations beyond the range of timestamps are no durations.
    length = F.round(F.col("elapsed_time") * 60) * 1_000_000
    end = F.try_add(F.unix_micros("start_date"), length.try_cast("bigint"))
    rows = activities.select(
        "id", "athlete_id", F.unix_micros("start_date").alias("start"), end.alias("end"), F.to_date("start_date").alias("day")
    ).where("athlete_id IS NOT NULL AND end > start")

    by_day = Window.partitionBy("athlete_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def carried(daily: DataFrame, value: str) -> DataFrame:
        """Per (athlete, day), the largest ``value`` of all days before."""
        return daily.select("athlete_id", "day", F.max(value).over(by_day).alias(f"_{value}"))

    ends = carried(rows.groupBy("athlete_id", "day").agg(F.max("end").alias("end")), "end")
    within = Window.partitionBy("athlete_id", "day").orderBy("start", "id")
    before = F.greatest(F.max("end").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.col("_end"))
    begins = rows.join(ends, ["athlete_id", "day"]).withColumn("_before", before).select(
        "id", "athlete_id", "day", "start", "end",
        F.when(F.col("_before").isNull() | (F.col("start") >= F.col("_before")), F.col("start")).alias("first"),
    )
    # The latest beginning up to an activity is that of its group.
    firsts = carried(begins.groupBy("athlete_id", "day").agg(F.max("first").alias("first")), "first")
    grouped = begins.join(firsts, ["athlete_id", "day"]).select(
        "id", "athlete_id", "end",
        F.greatest(F.max("first").over(within.rowsBetween(Window.unboundedPreceding, 0)), F.col("_first")).alias("first"),
    )
    groups = grouped.groupBy("athlete_id", "first").agg(
        F.max("end").alias("last"), F.count(F.lit(1)).alias("recordings")
    ).where("recordings > 1")
    return grouped.select("id", "athlete_id", "first").join(groups, ["athlete_id", "first"]).select(
        "id", "athlete_id",
        F.timestamp_micros("first").alias("group_start"), F.timestamp_micros("last").alias("group_end"), "recordings",
    )
