"""Jobs over the landed raw tables, the stored responses, runs and tokens.

Each job takes a session and the folder holding the tables and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacepark import schemas
from pacepark.functions.dates import local_date, monday
from pacepark.operators import cleanse, enrich, history, inferred, ingest, quality, refetch, storage, tokens, windows
from pacepark.session import new_work_dir, use_utc
from pacepark.sources.tables import read_table

# Moment the token jobs compare expiries with: 2027-01-01 00:00 UTC.
TOKEN_CHECK_EPOCH = 1_798_761_600
# Who may see tokens unmasked, and who is looking in the default report.
TOKEN_OWNERS = ("owner@example.org",)
REPORT_VIEWER = "analyst@example.org"


def _read(spark: SparkSession, tables_dir: str, name: str, schema: str | None = None) -> DataFrame:
    use_utc(spark)
    df = read_table(spark, tables_dir, name)
    if schema:
        wanted = [c.strip().split(" ")[0] for c in schema.split(",")]
        df = df.select(*wanted)
    return df


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "activity_landing", schemas.ACTIVITY_LANDING_SCHEMA)


def latest_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest typed version of every landed activity."""
    return cleanse.latest_activities(_landing(spark, tables_dir))


def latest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest typed profile of every athlete."""
    rows = cleanse.latest_profiles(_read(spark, tables_dir, "profile_landing"))
    return rows.select(
        "id", "first_name", "last_name", "city", "state", "country", "sex", "premium", "weight",
        "created_at", "updated_at", "run_date", "run_time",
    )


def landing_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts per run date; dates with too many unusable rows are also written to ``flagged_dates``."""
    work = new_work_dir(spark, "landing-quality")
    storage.overwrite(quality.landing_quality(_landing(spark, tables_dir)), f"{work}/quality")
    counts = storage.read(spark, f"{work}/quality")
    storage.overwrite(quality.flag_unusable(counts), f"{work}/flagged_dates")
    return counts


def rejected_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rejected_payloads(_landing(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrivals(_landing(spark, tables_dir))


def refetch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.refetch_changes(_landing(spark, tables_dir))


def payload_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.payload_schema_profile(_landing(spark, tables_dir))


def json_infer_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all landed payloads as one typed table; return its key paths with type and filled rows."""
    work = new_work_dir(spark, "typed-payloads")
    rows, schema = inferred.parse_payloads(_landing(spark, tables_dir), "athlete_activities")
    storage.overwrite(rows, f"{work}/payloads")
    return inferred.filled_paths(spark.read.schema(rows.schema).parquet(f"{work}/payloads"), schema)


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every athlete's profile as versions with validity dates."""
    return history.profile_history(cleanse.latest_profiles_by_run(_read(spark, tables_dir, "profile_landing")))


def activity_profile_at_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every activity with place, membership and weight as known when it started."""
    snapshots = cleanse.latest_profiles_by_run(_read(spark, tables_dir, "profile_landing"))
    return history.profile_at_start(
        _read(spark, tables_dir, "activities"), snapshots, ["city", "state", "country", "premium", "weight"]
    )


def full_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities that full loads returned but the table lacks, or that the source no longer has."""
    return ingest.full_load_reconciliation(
        _read(spark, tables_dir, "sync_runs"), _read(spark, tables_dir, "activity_responses"),
        _read(spark, tables_dir, "activities"),
    )


def refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed and cut-off activity requests to send again, each with its day and quarter-hour."""
    return refetch.refetch_plan(_read(spark, tables_dir, "activity_responses"))


def approx_weekly_active_athletes(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct athletes per local Monday week, from landed rows.

    Repeats do not change a distinct count, so no de-duplication is needed
    before the HyperLogLog++ sketch.
    """
    classified = cleanse.classify(_landing(spark, tables_dir), "athlete_activities")
    typed = classified.where(F.col(cleanse.REASON_COLUMN).isNull()).select(
        F.try_variant_get(cleanse.VARIANT_COLUMN, "$.athlete.id", "int").alias("athlete_id"),
        F.try_variant_get(cleanse.VARIANT_COLUMN, "$.start_date_local", "timestamp_ntz").alias("local_start"),
    ).where(F.col("athlete_id").isNotNull() & F.col("local_start").isNotNull())
    return typed.groupBy(monday(local_date("local_start")).alias("week_start")).agg(
        F.approx_count_distinct("athlete_id", rsd).cast("double").alias("active_athletes")
    )


def rejected_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.rejected_responses(
        _read(spark, tables_dir, "activity_responses"), _read(spark, tables_dir, "sync_runs")
    )


def sync_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.sync_run_audit(
        _read(spark, tables_dir, "sync_runs"), _read(spark, tables_dir, "activity_responses")
    )


def backfill_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.backfill_windows(_read(spark, tables_dir, "sync_runs")).drop("run_time")


def backfill_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.backfill_extract(
        _read(spark, tables_dir, "sync_runs"), _read(spark, tables_dir, "activities")
    )


def incremental_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.incremental_window(
        _read(spark, tables_dir, "sync_runs"), _read(spark, tables_dir, "activities")
    )


def expired_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens.expired_tokens(_read(spark, tables_dir, "athlete_tokens"), TOKEN_CHECK_EPOCH)


def token_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens.token_check(
        _read(spark, tables_dir, "sync_runs"), _read(spark, tables_dir, "athlete_tokens"), TOKEN_CHECK_EPOCH
    )


def masked_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token table as a viewer outside the owners sees it, also as view ``masked_tokens``."""
    masked = tokens.masked_tokens(_read(spark, tables_dir, "athlete_tokens"), TOKEN_OWNERS, REPORT_VIEWER)
    masked.createOrReplaceTempView("masked_tokens")
    return masked


def build_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.build_prompt(_read(spark, tables_dir, "activities"))


def _newest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.latest_profiles(_read(spark, tables_dir, "profile_landing"))


def country_monthly_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly distance and active athletes per country of the newest profile.

    Activities are reduced to one row per (athlete, month) before the join to
    profiles, so the join carries no per-activity rows and a busy athlete is
    one row per month.
    """
    from pacepark.functions.dates import month_start_date

    acts = _read(spark, tables_dir, "activities")
    per_athlete = acts.groupBy("athlete_id", month_start_date("start_date").alias("month")).agg(
        F.count(F.lit(1)).alias("activities"), F.sum("distance").alias("distance_km")
    )
    countries = _newest_profiles(spark, tables_dir).select(F.col("id").alias("athlete_id"), "country")
    joined = per_athlete.join(countries, "athlete_id", "left")
    return joined.groupBy("country", "month").agg(
        F.count_if(F.col("athlete_id").isNotNull()).alias("athletes"),
        F.sum("activities").cast("bigint").alias("activities"),
        F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("distance_km"),
    )


def athlete_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest profile joined to lifetime totals, one line per athlete."""
    acts = _read(spark, tables_dir, "activities").where(F.col("athlete_id").isNotNull())
    totals = acts.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("activities"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("distance_km"),
        F.min(local_date("start_date_local")).alias("first_activity"),
        F.max(local_date("start_date_local")).alias("last_activity"),
    )
    prof = _newest_profiles(spark, tables_dir).select(
        F.col("id").alias("athlete_id"), "first_name", "last_name", "city", "premium"
    )
    joined = totals.join(prof, "athlete_id", "left")
    return joined.select(
        "athlete_id", "first_name", "last_name", "city", "premium", "activities", "distance_km",
        "first_activity", "last_activity",
    )


# Reference SQL (DuckDB) stating what each job returns, over views named like
# the tables. Used by the tests to check the jobs.

EXPIRED_TOKENS_SQL = """
SELECT id, athlete_id, scope, expires_at,
       coalesce(expires_at <> 0 AND expires_at < 1798761600, false) AS expired
FROM athlete_tokens
"""

MASKED_TOKENS_SQL = """
SELECT id, athlete_id, scope, '***-**-****' AS access_token, expires_at, '***-**-****' AS refresh_token
FROM athlete_tokens
"""

TOKEN_CHECK_SQL = """
WITH runs AS (
  SELECT run_id, athlete_id, CAST(athlete_id AS VARCHAR) AS k,
         CASE WHEN job_name = 'activities_raw' THEN 'read,activity:read_all' ELSE 'profile:read_all' END AS scope
  FROM sync_runs
), first AS (
  SELECT athlete_id AS k, scope, min(id) AS token_id FROM athlete_tokens GROUP BY 1, 2
)
SELECT r.run_id, r.athlete_id, r.scope, f.token_id, f.token_id IS NOT NULL AS found,
       coalesce(f.token_id IS NOT NULL AND t.expires_at <> 0 AND t.expires_at < 1798761600, false) AS expired
FROM runs r
LEFT JOIN first f ON f.k = r.k AND f.scope = r.scope
LEFT JOIN athlete_tokens t ON t.id = f.token_id
"""

BACKFILL_WINDOWS_SQL = """
WITH runs AS (
  SELECT run_id, athlete_id,
         CAST(ceil((epoch_us(run_time) - 1704067200000000) / 8640000000000.0) AS BIGINT) AS n
  FROM sync_runs WHERE job_name = 'activities_raw' AND load_type = 'F'
)
SELECT run_id, athlete_id, CAST(w AS INTEGER) AS window_no,
       1704067200 + w * 8640000 AS after_epoch, 1704067200 + (w + 1) * 8640000 AS before_epoch
FROM runs, range(0, n) AS t(w)
WHERE n > 0
"""

INCREMENTAL_WINDOW_SQL = """
SELECT r.run_id, a.id, a.athlete_id, a.start_date
FROM sync_runs r JOIN activities a ON a.athlete_id = r.athlete_id
WHERE r.job_name = 'activities_raw' AND r.load_type = 'I'
  AND a.start_date >= r.run_time - INTERVAL 7 DAY AND a.start_date < r.run_time
"""

REFETCH_PLAN_SQL = """
WITH r AS (
  SELECT response_id, athlete_id, after_epoch AS a, before_epoch AS b, fetched_at,
         least(before_epoch, epoch_us(fetched_at) // 1000000) AS e, per_page, body,
         coalesce(status_code = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS is_array
  FROM activity_responses
), k AS (
  SELECT *, is_array AND (per_page IS NULL OR json_array_length(CASE WHEN is_array THEN body END) < per_page) AS complete FROM r
), gaps AS (SELECT * FROM k WHERE NOT complete AND a < e),
-- A gap is covered if its first second is, and every second at which a covering window ends inside it.
points AS (
  SELECT response_id, a AS t FROM gaps
  UNION SELECT g.response_id, w.b FROM gaps g JOIN k w
    ON w.complete AND w.athlete_id = g.athlete_id AND w.fetched_at > g.fetched_at AND w.b > g.a AND w.b < g.e
), still_open AS (
  SELECT DISTINCT g.* FROM gaps g JOIN points p USING (response_id)
  WHERE NOT EXISTS (
    SELECT 1 FROM k w WHERE w.complete AND w.athlete_id = g.athlete_id AND w.fetched_at > g.fetched_at AND w.a <= p.t AND p.t < w.b
  )
), requests AS (
  SELECT response_id, athlete_id, a AS f, CASE WHEN is_array THEN a + (e - a) // 2 ELSE e END AS t FROM still_open
  UNION ALL SELECT response_id, athlete_id, a + (e - a) // 2, e FROM still_open WHERE is_array
), numbered AS (SELECT *, row_number() OVER (ORDER BY response_id, f) - 1 AS n FROM requests WHERE f < t)
SELECT response_id, athlete_id, f AS request_after, t AS request_before,
       (n // 2000)::INTEGER AS send_day, (n % 2000 // 200)::INTEGER AS send_quarter
FROM numbered
"""
