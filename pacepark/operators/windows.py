"""Request windows of the sync runs, restated as joins over stored activities.

A full load asks for consecutive 100-day windows from 2024-01-01 and takes
at most one page of 100 activities per window; an incremental load asks for
the seven days before the run. Both are written as equality joins on a
derived bucket (window number, or day) plus an exact filter, so a busy
athlete never meets every one of their runs in a cross product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacepark.operators.ingest import ACTIVITIES_JOB, FULL, FULL_PAGE_SIZE, INCREMENTAL, INCREMENTAL_DAYS

BACKFILL_START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
WINDOW_DAYS = 100
_US_PER_DAY = 86_400_000_000


def _epoch(t: dt.datetime) -> int:
    return int(t.timestamp())


def _runs(sync_runs: DataFrame, load_type: str) -> DataFrame:
    return sync_runs.where(
        (F.col("job_name") == ACTIVITIES_JOB) & (F.col("load_type") == load_type)
    )


def backfill_windows(sync_runs: DataFrame, start: dt.datetime = BACKFILL_START,
                     window_days: int = WINDOW_DAYS) -> DataFrame:
    """Consecutive request windows of each full-load run, in epoch seconds.

    A run gets every window whose start lies before its run time; the last
    window is not clipped.
    """
    base_s = _epoch(start)
    step_s = window_days * 86_400
    elapsed_us = F.unix_micros("run_time") - F.lit(base_s * 1_000_000)
    count = F.ceil(elapsed_us / F.lit(step_s * 1_000_000)).cast("int")
    runs = _runs(sync_runs, FULL).select("run_id", "athlete_id", "run_time", count.alias("_n"))
    windows = runs.where(F.col("_n") > 0).select(
        "run_id", "athlete_id", "run_time",
        F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("window_no"),
    )
    after = F.lit(base_s) + F.col("window_no").cast("bigint") * F.lit(step_s)
    return windows.select(
        "run_id", "athlete_id", F.col("window_no").cast("int"),
        after.alias("after_epoch"), (after + F.lit(step_s)).alias("before_epoch"), "run_time",
    )


def backfill_extract(sync_runs: DataFrame, activities: DataFrame,
                     start: dt.datetime = BACKFILL_START, window_days: int = WINDOW_DAYS,
                     page_size: int = FULL_PAGE_SIZE) -> DataFrame:
    """Each full-load run's stored activities per window, first ``page_size`` kept.

    Activities get their window number arithmetically and are cut to the
    first ``page_size`` per (athlete, window) before joining the runs. Rows
    starting after a run time sort after every row before it, so the cut
    never drops a row a run would keep.
    """
    base_us = _epoch(start) * 1_000_000
    step_us = window_days * _US_PER_DAY
    window_no = F.floor((F.unix_micros("start_date") - F.lit(base_us)) / F.lit(step_us)).cast("int")
    acts = activities.where(
        F.col("athlete_id").isNotNull() & (F.unix_micros("start_date") >= F.lit(base_us))
    ).select("athlete_id", "id", "start_date", window_no.alias("window_no"))
    first_page = Window.partitionBy("athlete_id", "window_no").orderBy("start_date", "id")
    page = acts.withColumn("_r", F.row_number().over(first_page)).where(F.col("_r") <= page_size)
    windows = backfill_windows(sync_runs, start, window_days).select(
        "run_id", "athlete_id", "window_no", "run_time"
    )
    joined = windows.join(page, ["athlete_id", "window_no"]).where(F.col("start_date") < F.col("run_time"))
    per_run = Window.partitionBy("run_id", "window_no").orderBy("start_date", "id")
    kept = joined.withColumn("_k", F.row_number().over(per_run)).where(F.col("_k") <= page_size)
    return kept.select("run_id", "window_no", "id", "start_date")


def incremental_window(sync_runs: DataFrame, activities: DataFrame,
                       days: int = INCREMENTAL_DAYS) -> DataFrame:
    """Each incremental run's activities that started in the ``days`` before it.

    Runs are expanded to the UTC dates their window touches and joined on
    (athlete, date): each activity meets only the runs that can hold it.
    """
    runs = _runs(sync_runs, INCREMENTAL).select(
        "run_id", "athlete_id", "run_time",
        F.explode(
            F.sequence(
                F.to_date(F.col("run_time") - F.expr(f"INTERVAL {days} DAYS")), F.to_date("run_time")
            )
        ).alias("_day"),
    )
    acts = activities.where(F.col("start_date").isNotNull()).select(
        "id", "athlete_id", "start_date", F.to_date("start_date").alias("_day")
    )
    joined = runs.join(acts, ["athlete_id", "_day"])
    s = F.unix_micros("start_date")
    r = F.unix_micros("run_time")
    kept = joined.where((s >= r - F.lit(days * _US_PER_DAY)) & (s < r))
    return kept.select("run_id", "id", "athlete_id", "start_date")
