"""Streaming jobs run over a folder of source tables until all input is read.

Each job streams one source table file by file, writes under a fresh folder
of the session's checkpoint root and returns its output, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacepark import schemas
from pacepark.operators import storage
from pacepark.session import new_work_dir, use_utc
from pacepark.sources.tables import read_table, table_path
from pacepark.streaming import landing as streams


def _stream(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """The files of a table as a stream, whether the table is one file or a folder of part files."""
    path = table_path(tables_dir, name)
    if storage.is_folder(spark, path):
        return streams.file_stream(spark, path, schema)
    return streams.file_stream(spark, tables_dir, schema, pattern=f"{name}.parquet")


def activities_raw_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    work = new_work_dir(spark, "activities-raw-stream")
    responses = _stream(spark, tables_dir, "activity_responses", schemas.ACTIVITY_RESPONSE_SCHEMA)
    runs = read_table(spark, tables_dir, "sync_runs")
    raw = streams.land_activities_stream(spark, responses, runs, work)
    return spark.read.parquet(raw).select("source_id", "position", "athlete_activities", "run_date", "run_time")


def profile_raw_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    work = new_work_dir(spark, "profile-raw-stream")
    responses = _stream(spark, tables_dir, "profile_responses", schemas.PROFILE_RESPONSE_SCHEMA)
    runs = read_table(spark, tables_dir, "sync_runs")
    raw = streams.land_profiles_stream(spark, responses, runs, work)
    return spark.read.parquet(raw).select("request_id", "athlete_profile", "run_date", "run_time")


def activities_current_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    work = new_work_dir(spark, "activities-current-stream")
    landing = _stream(spark, tables_dir, "activity_landing", schemas.ACTIVITY_LANDING_SCHEMA)
    table = streams.current_activities_stream(spark, landing, work)
    return storage.read(spark, table).select(*schemas.ACTIVITY_SOURCE_COLUMNS)


def weekly_distance_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    work = new_work_dir(spark, "weekly-distance-stream")
    landing = _stream(spark, tables_dir, "activity_landing", schemas.ACTIVITY_LANDING_SCHEMA)
    weekly = streams.weekly_distance_stream(spark, landing, work)
    return storage.read(spark, weekly).select("athlete_id", "week_start", "activities", "distance_km")


def landing_dedupe_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    work = new_work_dir(spark, "landing-dedupe-stream")
    landing = _stream(spark, tables_dir, "activity_landing", schemas.ACTIVITY_LANDING_SCHEMA)
    totals = streams.dedupe_landing_stream(spark, landing, work)
    return streams.read_dedupe(spark, totals)
