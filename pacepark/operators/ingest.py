"""Landing raw API responses as schemaless raw rows.

Stored response bodies are matched to their sync run, checked, parsed once
to VARIANT and, for activities, exploded into one row per array element.
Bodies never pass through the driver: they are read as table rows and
parsed on the executors. The join to ``sync_runs`` is on ``run_id`` with the
run table cut down to four narrow columns first; adaptive execution turns
it into a broadcast join when that side measures small at run time and
keeps a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacepark.functions import payload
from pacepark.session import new_work_dir

ACTIVITIES_JOB = "activities_raw"
PROFILE_JOB = "profile_raw"
INCREMENTAL = "I"
FULL = "F"
INCREMENTAL_DAYS = 7
FULL_PAGE_SIZE = 100

# Reasons a stored response is refused, in the order they are checked.
UNKNOWN_RUN = "unknown_run"
BAD_LOAD_TYPE = "bad_load_type"
STATUS = "status"
UNPARSABLE = "unparsable"
NOT_ARRAY = "not_array"
NOT_PROFILE = "not_profile"

# How a full load and the current activities can differ.
NOT_STORED = "not_stored"
NOT_AT_SOURCE = "not_at_source"
PERIOD_SECONDS = 10 * 86_400


def _runs(sync_runs: DataFrame) -> DataFrame:
    return sync_runs.select(
        "run_id",
        F.col("load_type"),
        F.col("run_date").alias("_run_date"),
        F.col("run_time").alias("_run_time"),
        F.lit(True).alias("_run_found"),
    )


def response_reason(load_type: Column, status: Column, body_variant: Column, body: Column,
                    run_found: Column) -> Column:
    """Why an activity response yields nothing, or NULL when it is usable."""
    return (
        F.when(run_found.isNull(), F.lit(UNKNOWN_RUN))
        .when(~F.coalesce(load_type.isin(INCREMENTAL, FULL), F.lit(False)), F.lit(BAD_LOAD_TYPE))
        .when(status != 200, F.lit(STATUS))
        .when(body_variant.isNull(), F.lit(UNPARSABLE))
        .when(~payload.is_array_text(body), F.lit(NOT_ARRAY))
    )


def classify_activity_responses(responses: DataFrame, sync_runs: DataFrame) -> DataFrame:
    """Responses with their run, parsed body (``_body``) and refusal ``reason``."""
    joined = responses.join(_runs(sync_runs), "run_id", "left")
    return payload.parsed(joined, "body", "_body").withColumn(
        "reason",
        response_reason(F.col("load_type"), F.col("status_code"), F.col("_body"), F.col("body"),
                        F.col("_run_found")),
    )


def rejected_responses(responses: DataFrame, sync_runs: DataFrame) -> DataFrame:
    """Stored activity responses that yield no activities, with the reason."""
    rows = classify_activity_responses(responses, sync_runs)
    return rows.where(F.col("reason").isNotNull()).select(
        "response_id", "run_id", "status_code", "reason"
    )


def activity_elements(responses: DataFrame, sync_runs: DataFrame) -> DataFrame:
    """One raw row per kept activity element of the usable responses.

    Incremental runs keep elements that started in the seven days before the
    run time; full runs keep the first hundred elements that started inside
    the request window. Elements without an integral id or a readable start
    are dropped.
    """
    rows = classify_activity_responses(responses, sync_runs).where(F.col("reason").isNull())
    elements = rows.select(
        "response_id", "after_epoch", "before_epoch", "load_type", "_run_date", "_run_time",
        F.posexplode(F.try_variant_get("_body", "$", "array<variant>")).alias("position", "element"),
    )
    start = F.try_variant_get("element", "$.start_date", "timestamp")
    start_us = F.unix_micros(start)
    run_us = F.unix_micros("_run_time")
    incremental = (F.col("load_type") == INCREMENTAL) & (
        start_us >= run_us - F.lit(INCREMENTAL_DAYS * 86_400_000_000)
    ) & (start_us < run_us)
    full = (F.col("load_type") == FULL) & (F.col("position") < FULL_PAGE_SIZE) & (
        start_us >= F.col("after_epoch") * 1_000_000
    ) & (start_us < F.col("before_epoch") * 1_000_000)
    # Only an object can hold an integral id at $.id.
    kept = elements.where(
        payload.integral(F.col("element"), "$.id").isNotNull()
        & start.isNotNull()
        & (incremental | full)
    )
    return kept.select(
        F.col("response_id").alias("source_id"),
        F.col("position").cast("int").alias("position"),
        F.col("element").alias("athlete_activities"),
        F.col("_run_date").alias("run_date"),
        F.col("_run_time").alias("run_time"),
    )


def rejected_runs(sync_runs: DataFrame) -> DataFrame:
    """Activity runs whose load type is neither ``I`` nor ``F``."""
    runs = sync_runs.where(F.col("job_name") == ACTIVITIES_JOB)
    bad = ~F.coalesce(F.col("load_type").isin(INCREMENTAL, FULL), F.lit(False))
    return runs.where(bad).select("run_id", "athlete_id", "load_type", F.lit(BAD_LOAD_TYPE).alias("reason"))


def sync_run_audit(sync_runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Each activity run against its stored responses.

    Responses are reduced to one row per run before the join, so the join
    moves one small row per run instead of whole bodies.
    """
    ok = (F.col("status_code") == 200) & F.col("_body").isNotNull() & payload.is_array_text(F.col("body"))
    returned = F.when(ok, F.array_size(F.try_variant_get("_body", "$", "array<variant>")))
    per_run = (
        payload.parsed(responses, "body", "_body").select("run_id", ok.alias("ok"), returned.alias("n"))
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_if("ok").alias("ok_responses"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("activities_returned"),
        )
    )
    runs = sync_runs.where(F.col("job_name") == ACTIVITIES_JOB)
    joined = runs.join(per_run, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    responses_n = F.coalesce("responses", zero)
    ok_n = F.coalesce("ok_responses", zero)
    return joined.select(
        "run_id",
        "athlete_id",
        "run_date",
        "load_type",
        F.coalesce(F.col("load_type").isin(INCREMENTAL, FULL), F.lit(False)).alias("valid_load_type"),
        responses_n.alias("responses"),
        ok_n.alias("ok_responses"),
        (responses_n - ok_n).alias("error_responses"),
        F.coalesce("activities_returned", zero).alias("activities_returned"),
    )


def full_load_reconciliation(sync_runs: DataFrame, responses: DataFrame, activities: DataFrame) -> DataFrame:
    """Where each full load and the current activities differ, by run and activity id.

    ``not_stored``: the run returned the id, but ``activities`` lacks it.
    ``not_at_source``: ``activities`` holds it for the run's athlete, with a start
    before the run and inside the window of a response that wasn't full, and the
    run didn't return it. A full page may be cut off and a failed response shows
    nothing, so neither proves an absence.

    Response bodies are parsed once and reduced to ids, which are written.
    Stored activities meet the windows by an equality join on (athlete, period
    of ten days), so a busy athlete is split over periods.
    """
    spark = responses.sparkSession
    runs = sync_runs.where((F.col("job_name") == ACTIVITIES_JOB) & (F.col("load_type") == FULL)).select(
        "run_id", F.col("athlete_id").alias("run_athlete"), "run_time"
    )
    arrays = responses.where((F.col("status_code") == 200) & payload.is_array_text("body"))
    parsed = payload.parsed(arrays, "body", "_body").withColumn("elements", F.try_variant_get("_body", "$", "array<variant>"))
    ids = F.transform("elements", lambda e: payload.integral(e, "$.id"))
    used = parsed.where(F.col("elements").isNotNull()).join(runs, "run_id").select(
        "run_id", "run_athlete", "run_time", "after_epoch", "before_epoch",
        F.array_compact(ids).alias("ids"), (F.size("elements") < FULL_PAGE_SIZE).alias("complete"),
    )
    path = f"{new_work_dir(spark, 'full-loads')}/returned"
    used.write.parquet(path)
    used = spark.read.schema(used.schema).parquet(path)
    returned = used.select("run_id", "run_athlete", F.explode("ids").alias("id")).distinct()

    def period(epoch: Column) -> Column:
        # Everything before 1970 is one period, so that an open window has a bounded number of them.
        return F.greatest(F.floor(epoch / F.lit(PERIOD_SECONDS)), F.lit(0))

    end = F.least("before_epoch", F.unix_seconds("run_time") + 1)
    windows = used.where(F.col("complete") & (F.col("after_epoch") < end)).select(
        "run_id", "run_athlete", "run_time", "after_epoch", "before_epoch",
        F.explode(F.sequence(period(F.col("after_epoch")), period(end))).alias("period"),
    )
    second = F.unix_seconds("start_date")
    stored = activities.where(F.col("start_date").isNotNull()).select(
        "id", F.col("athlete_id").alias("run_athlete"), "start_date", second.alias("second"), period(second).alias("period")
    )
    expected = stored.join(windows, ["run_athlete", "period"]).where(
        "start_date < run_time AND second >= after_epoch AND second < before_epoch"
    ).select("run_id", "run_athlete", "id").distinct()

    missing = {
        NOT_STORED: returned.join(activities.select("id"), "id", "left_anti"),
        NOT_AT_SOURCE: expected.join(returned.select("run_id", "id"), ["run_id", "id"], "left_anti"),
    }
    found = [
        rows.select("run_id", "id", F.col("run_athlete").alias("athlete_id"), F.lit(state).alias("state"))
        for state, rows in missing.items()
    ]
    return found[0].unionByName(found[1])


# Profiles -----------------------------------------------------------------


def classify_profile_responses(responses: DataFrame, sync_runs: DataFrame) -> DataFrame:
    joined = responses.join(_runs(sync_runs), "run_id", "left")
    joined = payload.parsed(joined, "body", "_body")
    body_reason = payload.reject_reason(F.col("body"), F.col("_body"))
    reason = (
        F.when(F.col("_run_found").isNull(), F.lit(UNKNOWN_RUN))
        .when(F.col("status_code") != 200, F.lit(STATUS))
        .otherwise(body_reason)
    )
    return joined.withColumn("reason", reason)


def profile_rows(responses: DataFrame, sync_runs: DataFrame) -> DataFrame:
    """One raw profile row per usable profile response."""
    rows = classify_profile_responses(responses, sync_runs).where(F.col("reason").isNull())
    return rows.select(
        "request_id",
        F.col("_body").alias("athlete_profile"),
        F.col("_run_date").alias("run_date"),
        F.col("_run_time").alias("run_time"),
    )


def rejected_profile_responses(responses: DataFrame, sync_runs: DataFrame) -> DataFrame:
    rows = classify_profile_responses(responses, sync_runs).where(F.col("reason").isNotNull())
    return rows.select("request_id", "run_id", "status_code", "reason")
