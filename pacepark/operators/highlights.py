"""Every activity against the athlete's own past in the same type of sport."""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacepark.functions.scan import scan_groups

MONTH = 30 * 86_400_000_000  # 30 days of 24 hours, in microseconds
_SPORT = ["athlete_id", "type"]
_SCANNED = {
    "id": pa.int64(), "athlete_id": pa.int32(), "type": pa.string(), "month": pa.int64(), "start": pa.int64(), "speed": pa.float64(),
    "last": pa.int64(), "first": pa.bool_(), "month_speed": pa.float64(), "month_heart_rate": pa.float64(),
}


class _Means:
    """Means of speed and heart rate over the 30 days before an activity.

    Those days are the end of the month before and the beginning of the
    activity's own. Both parts only ever add up values, so no digits are lost.
    """

    def __init__(self) -> None:
        self.before: list[tuple] = []  # (start, speed, heart rate) of the month before, oldest first
        self.totals: list[tuple] | None = None  # their sums and counts, each from a row to the month's end
        self.own = (0.0, 0, 0.0, 0)
        self.at = 0

    @staticmethod
    def _plus(sums: tuple, speed: float, heart_rate: float | None) -> tuple:
        beats = (0.0, 0) if heart_rate is None else (heart_rate, 1)
        return sums[0] + speed, sums[1] + 1, sums[2] + beats[0], sums[3] + beats[1]

    def add(self, own: bool, start: int, speed: float, heart_rate: float | None) -> None:
        if own:
            self.own = self._plus(self.own, speed, heart_rate)
        else:
            self.before.append((start, speed, heart_rate))

    def until(self, start: int) -> tuple[float | None, float | None]:
        if self.totals is None:
            self.totals = [(0.0, 0, 0.0, 0)]
            for _, speed, heart_rate in reversed(self.before):
                self.totals.append(self._plus(self.totals[-1], speed, heart_rate))
            self.totals.reverse()
        while self.at < len(self.before) and self.before[self.at][0] < start - MONTH:
            self.at += 1
        speed, n, beats, n_beats = (a + b for a, b in zip(self.totals[self.at], self.own, strict=True))
        return speed / n if n else None, beats / n_beats if n_beats else None


def _compare_with_past():
    """Compares activities, given by start, with those that started earlier in their month and the one before."""
    means = _Means()
    # Activities that no later one was as fast as: starts rise, speeds fall (kept negative, for bisect).
    starts: list[int] = []
    speeds: list[float] = []
    waiting: list[tuple] = []  # equal starts aren't earlier, so they join the past together

    def step(id_, athlete_id, type_, month, own, start, speed, heart_rate):
        if waiting and waiting[0][1] < start:
            for past in waiting:
                means.add(*past)
                while speeds and speeds[-1] >= -past[2]:
                    starts.pop()
                    speeds.pop()
                starts.append(past[1])
                speeds.append(-past[2])
            waiting.clear()
        waiting.append((own, start, speed, heart_rate))
        if not own:
            return None
        as_fast = bisect_right(speeds, -speed)
        last = starts[as_fast - 1] if as_fast else None
        return id_, athlete_id, type_, month, start, speed, last, not starts, *means.until(start)

    return step


def activity_highlights(activities: DataFrame) -> DataFrame:
    """When the athlete was last as fast, whether it is a record, and the means of the 30 days before.

    The past of an activity holds the same athlete's activities of the same type
    with an earlier start. Rows without a type, a start or a speed take no part.

    History is cut into months of 30 days, which also splits a busy athlete over
    tasks. One ordered pass compares each activity with its own month and the
    one before. If nothing there was as fast, the monthly top speeds tell which
    older month to look in, and a running maximum over that month's activities,
    fastest first, gives the latest that was.
    """
    start = F.unix_micros("start_date")
    rows = activities.where("athlete_id IS NOT NULL AND type IS NOT NULL AND start_date IS NOT NULL AND average_speed IS NOT NULL").select(
        F.col("id").cast("long"), F.col("athlete_id").cast("int"), "type", F.floor(start / F.lit(MONTH)).alias("month"), start.alias("start"),
        F.col("average_speed").cast("double").alias("speed"), F.col("average_heart_rate").cast("double").alias("heart_rate"),
    )
    # A month is also read by the one after it.
    readers = rows.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later")).select(
        "id", *_SPORT, (F.col("month") + F.col("later")).alias("month"), (F.col("later") == 0).alias("own"), "start", "speed", "heart_rate",
    )
    compared = scan_groups(readers, [*_SPORT, "month"], ["start"], _compare_with_past, _SCANNED)

    # One row per athlete, type and month.
    older = Window.partitionBy(*_SPORT).orderBy("month").rangeBetween(Window.unboundedPreceding, -2)
    tops = rows.groupBy(*_SPORT, "month").agg(F.max("speed").alias("top")).select(
        *_SPORT, "month", F.collect_list(F.struct("month", "top")).over(older).alias("older")
    )
    as_fast = F.filter("older", lambda m: m["top"] >= F.col("speed"))
    placed = compared.join(tops, [*_SPORT, "month"]).select(
        "*", F.when(F.col("last").isNull(), F.array_max(F.transform(as_fast, lambda m: m["month"]))).alias("look_in")
    )
    # Each activity stands in its own month; those that look further also ask in an older one.
    asked = placed.withColumn("first", F.col("first") & (F.size("older") == 0)).drop("older").select(
        "*", F.explode(F.array_compact(F.array("month", "look_in"))).alias("in_month")
    )
    stands = F.col("in_month") == F.col("month")
    fastest_first = Window.partitionBy(*_SPORT, "in_month").orderBy(F.desc("speed")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    answered = asked.withColumn("found", F.max(F.when(stands, F.col("start"))).over(fastest_first))
    last = F.when(stands, F.col("last")).otherwise(F.col("found"))
    return answered.where(~stands | F.col("look_in").isNull()).select(
        "id", "athlete_id", F.timestamp_micros(last).alias("last_as_fast"), (last.isNull() & ~F.col("first")).alias("new_record"),
        "month_speed", "month_heart_rate",
    )
