"""Which activity requests to send again, and when."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacepark.functions import payload
from pacepark.functions.scan import scan_groups
from pacepark.session import new_work_dir

# What the source allows.
REQUESTS_PER_QUARTER = 200
REQUESTS_PER_DAY = 2000
# Seconds of a period; windows are compared period by period.
PERIOD_SECONDS = 10 * 86_400
# Requests are numbered within runs of 2^16 response ids.
_PART_BITS = 16
_GAP = {
    "response_id": pa.int64(), "athlete_id": pa.int32(), "after_epoch": pa.int64(), "end_epoch": pa.int64(), "cut_off": pa.bool_(),
}


def _find_open():
    """Takes one athlete's windows, last fetched first, and returns the gaps that later complete ones leave open."""
    # What complete windows cover so far: apart from each other, ascending.
    starts: list[int] = []
    ends: list[int] = []
    waiting: list[tuple[int, int, int]] = []  # equal times aren't later, so they are added together

    def cover(start: int, end: int) -> None:
        first, last = bisect_left(ends, start), bisect_right(starts, end)
        if first < last:
            start, end = min(start, starts[first]), max(end, ends[last - 1])
        starts[first:last], ends[first:last] = [start], [end]

    def step(response_id, athlete_id, after_epoch, end_epoch, cut_off, complete, fetched, period, start, end):
        if waiting and waiting[0][0] > fetched:
            for _, *window in waiting:
                cover(*window)
            waiting.clear()
        if complete:
            waiting.append((fetched, start, end))
            return None
        at = bisect_right(starts, start) - 1
        if at >= 0 and ends[at] >= end:
            return None
        return response_id, athlete_id, after_epoch, end_epoch, cut_off

    return step


def open_gaps(responses: DataFrame) -> DataFrame:
    """Requested seconds that no complete response has answered, one row per failed or cut-off response.

    A response is complete if it is an array with fewer elements than a page
    holds. Any other leaves a gap up to the moment it was fetched, until complete
    responses that were fetched later cover it together.

    Windows are cut at period borders, so that an athlete with many responses is
    split over periods; a gap is open if any of its pieces is.
    """
    narrow = payload.parsed(
        responses.select("response_id", "athlete_id", "after_epoch", "before_epoch", "per_page", "status_code", "body", "fetched_at"), "body", "_body"
    )
    elements = F.array_size(F.try_variant_get("_body", "$", "array<variant>"))
    is_array = F.coalesce((F.col("status_code") == 200) & F.col("_body").isNotNull() & payload.is_array_text("body"), F.lit(False))
    short = F.col("per_page").isNull() | (elements < F.col("per_page"))
    # A complete window counts for gaps that ended before it was fetched, so both may end there.
    end = F.least(F.col("before_epoch"), F.unix_seconds("fetched_at"))
    windows = narrow.select(
        F.col("response_id").cast("long"), F.col("athlete_id").cast("int"), "after_epoch", end.alias("end_epoch"),
        is_array.alias("cut_off"), (is_array & short).alias("complete"), F.unix_micros("fetched_at").alias("fetched"),
    ).where("after_epoch < end_epoch")

    def period(epoch: Column) -> Column:
        # Everything before 1970 is one period, so that an open window has a bounded number of them.
        return F.greatest(F.floor(epoch / F.lit(PERIOD_SECONDS)), F.lit(0))

    pieces = windows.select(
        "*", F.explode(F.sequence(period(F.col("after_epoch")), period(F.col("end_epoch") - 1))).alias("period")
    ).select(
        "*",
        F.when(F.col("period") == 0, F.col("after_epoch")).otherwise(F.greatest("after_epoch", F.col("period") * PERIOD_SECONDS)).alias("start"),
        F.least("end_epoch", (F.col("period") + 1) * PERIOD_SECONDS).alias("end"),
    )
    return scan_groups(pieces, ["athlete_id", "period"], [F.desc("fetched")], _find_open, _GAP).distinct()


def refetch_plan(responses: DataFrame, per_quarter: int = REQUESTS_PER_QUARTER, per_day: int = REQUESTS_PER_DAY) -> DataFrame:
    """The requests that close all open gaps, with the day and quarter-hour to send each in.

    A gap is requested again as a whole. Where the response was cut off, the
    same request would be cut off again, so it is halved. Requests are written
    once, then numbered by response and start within ranges of response ids; each
    range goes on where the one before ends, so no task sees all requests.
    """
    after, end = F.col("after_epoch"), F.col("end_epoch")
    middle = after + F.shiftright(end - after, 1)
    whole = F.array(F.struct(after.alias("request_after"), end.alias("request_before")))
    halves = F.array(
        F.struct(after.alias("request_after"), middle.alias("request_before")), F.struct(middle.alias("request_after"), end.alias("request_before"))
    )
    requests = open_gaps(responses).select(
        "response_id", "athlete_id", F.inline(F.when(F.col("cut_off"), halves).otherwise(whole))
    ).where("request_after < request_before").withColumn("_part", F.shiftright("response_id", _PART_BITS))
    path = f"{new_work_dir(responses.sparkSession, 'refetch')}/requests"
    requests.write.parquet(path)
    requests = responses.sparkSession.read.schema(requests.schema).parquet(path)

    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = requests.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_ahead"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy("response_id", "request_after"))
    numbered = requests.withColumn("_within", within).join(ahead, "_part").withColumn("_number", F.col("_ahead") + F.col("_within") - 1)
    return numbered.select(
        "response_id", "athlete_id", "request_after", "request_before",
        F.expr(f"_number DIV {per_day}").cast("int").alias("send_day"),
        F.expr(f"_number % {per_day} DIV {per_quarter}").cast("int").alias("send_quarter"),
    )
