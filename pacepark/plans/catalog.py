"""Table declarations: typed, commented columns, layout and compression.

The DDL is generated from the same field lists the jobs extract with, so a
declared table always matches what the jobs write.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacepark import schemas
from pacepark.operators.calendar import calendar_days, with_attributes
from pacepark.operators.tokens import MASK
from pacepark.session import new_work_dir, use_utc
from pacepark.sources.tables import read_table

CALENDAR_START = dt.date(2024, 1, 1)

_COMMENTS = {
    "run_date": "Date of the sync run that fetched the row",
    "run_time": "Instant of the sync run that fetched the row",
    "athlete_intelligence": "Model-written note on pace, time and heart rate",
    "athlete_activities": "One activity as the API sent it",
    "athlete_profile": "One profile as the API sent it",
    "id": "Row id",
    "cal_date": "The day",
    "cal_day": "Day of the month",
    "cal_month": "Month, 1 to 12",
    "cal_year": "Calendar year",
    "cal_day_of_week": "Number of the weekday",
    "cal_day_name": "Name of the weekday",
    "cal_week_of_year": "ISO week number",
    "cal_month_name": "Name of the month",
    "cal_quarter": "Quarter, 1 to 4",
    "is_weekend": "Whether the day is a Saturday or Sunday",
    "last_day_of_month": "Last day of the day's month",
    "athlete_id": "Athlete the token belongs to",
    "scope": "What the token gives access to",
    "access_token": "Token sent with each request",
    "expires_at": "Expiry in epoch seconds; NULL or 0: never",
    "refresh_token": "Token that a new access token is fetched with",
}


def _column_ddl(fields) -> str:
    parts = []
    for f in fields:
        name, sql_type, comment = (
            (f.name, f.sql_type, f.comment or f"Payload key {f.path[2:]}") if isinstance(f, schemas.Field) else (f[0], f[1], "")
        )
        comment = comment or _COMMENTS.get(name, "")
        text = f"`{name}` {sql_type}"
        if comment:
            text += " COMMENT '" + comment.replace("'", "\\'") + "'"
        parts.append(text)
    return ",\n  ".join(parts)


def table_ddl(database: str, location: str) -> dict[str, str]:
    """``CREATE TABLE`` statements for the six tables, keyed by table name."""
    opts = "USING parquet OPTIONS (compression 'zstd')"
    def raw_cols(payload: str) -> list:
        return [(payload, "variant"), *schemas.RUN_COLUMNS]

    specs = {
        "activities_raw": (raw_cols("athlete_activities"), True, "One landed activity per fetch"),
        "profile_raw": (raw_cols("athlete_profile"), True, "One landed profile per fetch"),
        "activities": (
            list(schemas.ACTIVITY_FIELDS) + list(schemas.RUN_COLUMNS) + [schemas.SUMMARY_COLUMN],
            True, "Current typed row per activity",
        ),
        "profiles": (list(schemas.PROFILE_FIELDS) + list(schemas.RUN_COLUMNS), True,
                     "Typed profile per athlete and run date"),
        "cal_dim": (list(schemas.CALENDAR_COLUMNS), False, "One row per calendar day"),
        "tokens": (list(schemas.TOKEN_COLUMNS), False, "API tokens per athlete and scope"),
    }
    out = {}
    for name, (cols, partitioned, comment) in specs.items():
        layout = " PARTITIONED BY (run_date)" if partitioned else ""
        out[name] = (
            f"CREATE TABLE IF NOT EXISTS {database}.{name} (\n  {_column_ddl(cols)}\n) {opts}{layout}\n"
            f"LOCATION '{location}/{name}'\nCOMMENT '{comment}'"
        )
    return out


def create_tables(spark: SparkSession, database: str, location: str, allowed_users=()) -> None:
    """Declare the tables, the token mask function and the masked token view."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for statement in table_ddl(database, location).values():
        spark.sql(statement)
    users = ", ".join("'" + u.replace("'", "''") + "'" for u in allowed_users) or "NULL"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION mask_token(token STRING) RETURNS STRING "
        f"RETURN CASE WHEN current_user() IN ({users}) THEN token ELSE '{MASK}' END"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {database}_masked_tokens AS "
        f"SELECT id, athlete_id, scope, mask_token(access_token) AS access_token, expires_at, "
        f"mask_token(refresh_token) AS refresh_token FROM {database}.tokens"
    )


def insert(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append a DataFrame to a declared table, matching its column order."""
    df.select(*spark.table(table).columns).write.insertInto(table)


def create_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the tables and load the source tables into them.

    Returns one row per declared column with its table, type, comment and the
    table's row count after loading.
    """
    use_utc(spark)
    work = new_work_dir(spark, "tables")
    database = f"pacepark_{uuid.uuid4().hex[:8]}"
    create_tables(spark, database, work, allowed_users=("owner@example.org",))

    landing = read_table(spark, tables_dir, "activity_landing")
    raw = landing.select(F.try_parse_json("athlete_activities").alias("athlete_activities"), "run_date", "run_time")
    insert(spark, raw.where(F.col("athlete_activities").isNotNull()), f"{database}.activities_raw")
    profiles = read_table(spark, tables_dir, "profile_landing")
    raw = profiles.select(F.try_parse_json("athlete_profile").alias("athlete_profile"), "run_date", "run_time")
    insert(spark, raw.where(F.col("athlete_profile").isNotNull()), f"{database}.profile_raw")
    acts = read_table(spark, tables_dir, "activities")
    insert(spark, acts.select(*schemas.ACTIVITY_COLUMNS), f"{database}.activities")
    tokens = read_table(spark, tables_dir, "athlete_tokens")
    insert(spark, tokens.select(*[c for c, _ in schemas.TOKEN_COLUMNS]), f"{database}.tokens")
    last = acts.agg(F.max(F.to_date("start_date_local")).alias("m"))
    days = calendar_days(F.lit(CALENDAR_START), F.make_date(F.year("m"), F.lit(12), F.lit(31)), last)
    insert(spark, with_attributes(days, CALENDAR_START), f"{database}.cal_dim")

    rows = []
    for name in table_ddl(database, work):
        count = spark.table(f"{database}.{name}").count()
        for col in spark.catalog.listColumns(f"{database}.{name}"):
            rows.append((name, col.name, col.dataType, col.description or "", bool(col.isPartition), count))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, comment string, "
              "is_partition boolean, table_rows bigint",
    )


def calendar_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar table from 2024-01-01 to the end of the last year with activity."""
    use_utc(spark)
    acts = read_table(spark, tables_dir, "activities")
    last = acts.agg(F.max(F.to_date("start_date_local")).alias("m"))
    days = calendar_days(F.lit(CALENDAR_START), F.make_date(F.year("m"), F.lit(12), F.lit(31)), last)
    return with_attributes(days, CALENDAR_START)
