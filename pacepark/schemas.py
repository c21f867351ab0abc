"""Column lists for every table the engine reads or writes.

One list per entity drives extraction from the raw JSON payload, the typed
schema of the cleansed table and its DDL, so the three can never drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    """A typed column read from one JSON path of a raw payload.

    ``convert`` names a unit change applied after extraction:
    ``km`` (metres to kilometres), ``minutes`` (seconds to minutes),
    ``trim`` (strip leading and trailing spaces) or ``None``.
    """

    name: str
    sql_type: str
    path: str
    convert: str | None = None
    comment: str = ""


# The 43 typed activity columns, in table order.
ACTIVITY_FIELDS: tuple[Field, ...] = (
    Field("id", "bigint", "$.id", comment="Activity id"),
    Field("athlete_id", "int", "$.athlete.id", comment="Owning athlete"),
    Field("athlete_count", "int", "$.athlete_count"),
    Field("average_cadence", "double", "$.average_cadence"),
    Field("average_speed", "double", "$.average_speed", comment="Metres per second"),
    Field("comment_count", "int", "$.comment_count"),
    Field("is_commute", "boolean", "$.commute"),
    Field("device_name", "string", "$.device_name"),
    Field("display_hide_heartrate_option", "boolean", "$.display_hide_heartrate_option"),
    Field("distance", "double", "$.distance", "km", "Kilometres, 2 places"),
    Field("elapsed_time", "double", "$.elapsed_time", "minutes", "Minutes, 2 places"),
    Field("elev_high", "double", "$.elev_high", comment="Highest point, metres"),
    Field("elev_low", "double", "$.elev_low", comment="Lowest point, metres"),
    Field("external_id", "string", "$.external_id"),
    Field("is_flagged", "boolean", "$.flagged"),
    Field("is_from_accepted_tag", "boolean", "$.from_accepted_tag"),
    Field("has_heartrate", "boolean", "$.has_heartrate"),
    Field("has_kudoed", "boolean", "$.has_kudoed"),
    Field("is_heartrate_opt_out", "boolean", "$.heartrate_opt_out"),
    Field("kudos_count", "int", "$.kudos_count"),
    Field("is_manual", "boolean", "$.manual"),
    Field("map_id", "string", "$.map.id"),
    Field("max_speed", "double", "$.max_speed", comment="Metres per second"),
    Field("moving_time", "double", "$.moving_time", "minutes", "Minutes, 2 places"),
    Field("name", "string", "$.name"),
    Field("photo_count", "int", "$.photo_count"),
    Field("pr_count", "int", "$.pr_count"),
    Field("is_private", "boolean", "$.private"),
    Field("resource_state", "int", "$.resource_state"),
    Field("sport_type", "string", "$.sport_type"),
    Field("start_date", "timestamp", "$.start_date", comment="Start, UTC instant"),
    Field("start_date_local", "timestamp_ntz", "$.start_date_local",
          comment="Start, local wall-clock time"),
    Field("timezone", "string", "$.timezone"),
    Field("total_elevation_gain", "double", "$.total_elevation_gain"),
    Field("total_photo_count", "int", "$.total_photo_count"),
    Field("is_trainer", "boolean", "$.trainer"),
    Field("type", "string", "$.type"),
    Field("upload_id", "string", "$.upload_id_str"),
    Field("utc_offset", "int", "$.utc_offset", comment="Seconds east of UTC"),
    Field("visibility", "string", "$.visibility"),
    Field("workout_type", "int", "$.workout_type"),
    Field("average_heart_rate", "double", "$.average_heartrate"),
    Field("max_heart_rate", "double", "$.max_heartrate"),
)

# Audit columns stamped by the sync run, and the model-written note.
RUN_COLUMNS: tuple[tuple[str, str], ...] = (("run_date", "date"), ("run_time", "timestamp"))
SUMMARY_COLUMN = ("athlete_intelligence", "string")

ACTIVITY_TYPED_COLUMNS = tuple(f.name for f in ACTIVITY_FIELDS)
ACTIVITY_SOURCE_COLUMNS = ACTIVITY_TYPED_COLUMNS + tuple(c for c, _ in RUN_COLUMNS)
ACTIVITY_COLUMNS = ACTIVITY_SOURCE_COLUMNS + (SUMMARY_COLUMN[0],)

# The nine fields the summary model sees, in prompt order.
PROMPT_FIELDS: tuple[str, ...] = (
    "average_speed",
    "elev_high",
    "elev_low",
    "max_speed",
    "moving_time",
    "sport_type",
    "total_elevation_gain",
    "average_heart_rate",
    "max_heart_rate",
)

# The 17 typed profile columns, in table order.
PROFILE_FIELDS: tuple[Field, ...] = (
    Field("id", "int", "$.id", comment="Athlete id"),
    Field("first_name", "string", "$.firstname", "trim"),
    Field("last_name", "string", "$.lastname", "trim"),
    Field("badge_type_id", "int", "$.badge_type_id"),
    Field("bio", "string", "$.bio", "trim"),
    Field("city", "string", "$.city", "trim"),
    Field("state", "string", "$.state", "trim"),
    Field("country", "string", "$.country", "trim"),
    Field("premium", "boolean", "$.premium"),
    Field("profile", "string", "$.profile"),
    Field("profile_medium", "string", "$.profile_medium"),
    Field("resource_state", "int", "$.resource_state"),
    Field("sex", "string", "$.sex"),
    Field("summit", "boolean", "$.summit"),
    Field("weight", "float", "$.weight"),
    Field("created_at", "timestamp", "$.created_at"),
    Field("updated_at", "timestamp", "$.updated_at"),
)
PROFILE_COLUMNS = tuple(f.name for f in PROFILE_FIELDS) + tuple(c for c, _ in RUN_COLUMNS)

CALENDAR_COLUMNS: tuple[tuple[str, str], ...] = (
    ("id", "bigint"),
    ("cal_date", "date"),
    ("cal_day", "int"),
    ("cal_month", "int"),
    ("cal_year", "int"),
    ("cal_day_of_week", "int"),
    ("cal_day_name", "string"),
    ("cal_week_of_year", "int"),
    ("cal_month_name", "string"),
    ("cal_quarter", "int"),
    ("is_weekend", "boolean"),
    ("last_day_of_month", "date"),
)

TOKEN_COLUMNS: tuple[tuple[str, str], ...] = (
    ("id", "bigint"),
    ("athlete_id", "string"),
    ("scope", "string"),
    ("access_token", "string"),
    ("expires_at", "int"),
    ("refresh_token", "string"),
)


def ddl(columns) -> str:
    """Spark DDL string for ``(name, type)`` pairs or ``Field`` objects."""
    parts = []
    for c in columns:
        name, sql_type = (c.name, c.sql_type) if isinstance(c, Field) else c
        parts.append(f"`{name}` {sql_type}")
    return ", ".join(parts)


def struct(columns) -> T.StructType:
    return T.StructType.fromDDL(ddl(columns))


def activity_schema() -> T.StructType:
    """Schema of the current activities table (46 columns)."""
    return struct(ACTIVITY_FIELDS + RUN_COLUMNS + (SUMMARY_COLUMN,))


def profile_schema() -> T.StructType:
    return struct(PROFILE_FIELDS + RUN_COLUMNS)


ACTIVITY_LANDING_SCHEMA = "athlete_activities string, run_date date, run_time timestamp"
PROFILE_LANDING_SCHEMA = "athlete_profile string, run_date date, run_time timestamp"
ACTIVITY_RESPONSE_SCHEMA = (
    "response_id bigint, run_id bigint, athlete_id int, after_epoch bigint, before_epoch bigint, "
    "per_page int, status_code int, body string, fetched_at timestamp"
)
PROFILE_RESPONSE_SCHEMA = (
    "request_id bigint, run_id bigint, athlete_id int, status_code int, body string, "
    "fetched_at timestamp"
)
SYNC_RUN_SCHEMA = (
    "run_id bigint, job_name string, athlete_id int, load_type string, run_date date, "
    "run_time timestamp"
)
