"""Dashboard and analytics jobs over the current activities table.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame. The dashboard's filter values are parameters with the
defaults the widgets use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacepark.operators import highlights, metrics, streaks, training
from pacepark.session import use_utc
from pacepark.sources.tables import read_table


def _activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "activities")


def total_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter: number of activities."""
    return metrics.total_activities(_activities(spark, tables_dir))


def total_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter: kilometres over all activities."""
    return metrics.total_distance(_activities(spark, tables_dir))


def max_average_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter: highest per-activity average speed."""
    return metrics.max_average_speed(_activities(spark, tables_dir))


def monthly_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend: distance per UTC month."""
    return metrics.monthly_distance(_activities(spark, tables_dir))


def monthly_average_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend: mean average speed per UTC month."""
    return metrics.monthly_average_speed(_activities(spark, tables_dir))


def athlete_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters per athlete."""
    return metrics.athlete_totals(_activities(spark, tables_dir))


def athlete_monthly_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly distance, mean speed and count per athlete."""
    return metrics.athlete_monthly_distance(_activities(spark, tables_dir))


def monthly_distance_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly distance broken out by activity type."""
    return metrics.monthly_distance_by_type(_activities(spark, tables_dir))


def type_facet(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2025, 6, 30),
) -> DataFrame:
    """Type filter values, counted under the date filter."""
    return metrics.type_facet(_activities(spark, tables_dir), metrics.local_range_predicate(start, end))


def date_facet(spark: SparkSession, tables_dir: str, activity_type: str = "Run") -> DataFrame:
    """Date filter values, counted under the type filter."""
    return metrics.date_facet(_activities(spark, tables_dir), F.col("type") == F.lit(activity_type))


def filter_type(spark: SparkSession, tables_dir: str, activity_type: str = "Ride") -> DataFrame:
    """Activities of one type."""
    return metrics.filter_type(_activities(spark, tables_dir), activity_type)


def filter_date_range(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = dt.date(2025, 6, 1),
    end: dt.date = dt.date(2025, 8, 31),
) -> DataFrame:
    """Activities on a range of local days."""
    return metrics.filter_date_range(_activities(spark, tables_dir), start, end)


def filtered_totals(
    spark: SparkSession,
    tables_dir: str,
    activity_type: str = "Run",
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2025, 12, 31),
) -> DataFrame:
    """Counters under both filters."""
    rows = metrics.filter_date_range(
        metrics.filter_type(_activities(spark, tables_dir), activity_type), start, end
    )
    return metrics.dashboard_counters(rows)


def fitness_and_fatigue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, fitness and fatigue of every athlete on every day."""
    return training.fitness_and_fatigue(_activities(spark, tables_dir))


def overlapping_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities recorded at the same time as others of their athlete."""
    return training.overlapping_recordings(_activities(spark, tables_dir))


def speed_vs_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.pairs(_activities(spark, tables_dir), "average_speed", "average_cadence")


def elevation_gain_vs_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.pairs(_activities(spark, tables_dir), "total_elevation_gain", "average_cadence")


def heart_rate_vs_elevation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.pairs(_activities(spark, tables_dir), "average_heart_rate", "elev_high")


def max_heart_rate_vs_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.pairs(_activities(spark, tables_dir), "max_heart_rate", "max_speed")


def weekly_training_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.weekly_training_load(_activities(spark, tables_dir))


def monthly_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.monthly_leaderboard(_activities(spark, tables_dir))


def personal_bests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.personal_bests(_activities(spark, tables_dir))


def approx_active_athletes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_active_athletes_by_month(_activities(spark, tables_dir))


def speed_percentiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.speed_percentiles_by_type(_activities(spark, tables_dir))


def activity_highlights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every activity against the athlete's own past: last as fast, record, means of the month before."""
    return highlights.activity_highlights(_activities(spark, tables_dir))


# Streaks -------------------------------------------------------------------


def activity_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five calendar-keyed streaks, all athletes pooled (the dashboard table)."""
    return streaks.pooled_top_streaks(_activities(spark, tables_dir))


def athlete_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaks.iso_streaks(_activities(spark, tables_dir))


def athlete_top_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaks.iso_top_streaks(_activities(spark, tables_dir))


def athlete_streaks_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaks.calendar_streaks(_activities(spark, tables_dir))


def athlete_top_streaks_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's top five streaks for each athlete instead of pooled."""
    return streaks.calendar_top_streaks(_activities(spark, tables_dir))


def current_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaks.current_streaks(_activities(spark, tables_dir))


def missed_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaks.missed_weeks(_activities(spark, tables_dir))


def missed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaks.missed_days(_activities(spark, tables_dir))


def athlete_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaks.activity_span(_activities(spark, tables_dir))


# Reference SQL (DuckDB) stating what each job returns, over views named like
# the tables. Used by the tests to check the jobs.

TOTAL_ACTIVITIES_SQL = "SELECT count(id)::BIGINT AS total_activities FROM activities"

TOTAL_DISTANCE_SQL = "SELECT sum(distance) AS total_distance FROM activities"

MAX_AVERAGE_SPEED_SQL = "SELECT max(average_speed) AS max_average_speed FROM activities"

MONTHLY_DISTANCE_SQL = """
SELECT date_trunc('month', start_date AT TIME ZONE 'UTC') AS month, sum(distance) AS total_distance
FROM activities GROUP BY 1
"""

MONTHLY_AVERAGE_SPEED_SQL = """
SELECT date_trunc('month', start_date AT TIME ZONE 'UTC') AS month, avg(average_speed) AS average_speed
FROM activities GROUP BY 1
"""

TYPE_FACET_SQL = """
SELECT type, count(*) FILTER (WHERE start_date_local >= TIMESTAMP '2025-01-01'
                                AND start_date_local < TIMESTAMP '2025-07-01')::BIGINT AS n
FROM activities GROUP BY type
"""

DATE_FACET_SQL = """
SELECT start_date_local, count(*) FILTER (WHERE type = 'Run')::BIGINT AS n
FROM activities GROUP BY start_date_local
"""

ATHLETE_TOTALS_SQL = """
SELECT athlete_id, count(id)::BIGINT AS total_activities, sum(distance) AS total_distance,
       max(average_speed) AS max_average_speed
FROM activities GROUP BY athlete_id
"""

ATHLETE_MONTHLY_DISTANCE_SQL = """
SELECT athlete_id, date_trunc('month', start_date AT TIME ZONE 'UTC') AS month,
       sum(distance) AS total_distance, avg(average_speed) AS average_speed,
       count(*)::BIGINT AS activities
FROM activities GROUP BY 1, 2
"""

FILTER_TYPE_SQL = "SELECT * FROM activities WHERE type = 'Ride'"

FILTER_DATE_RANGE_SQL = """
SELECT * FROM activities
WHERE start_date_local >= TIMESTAMP '2025-06-01' AND start_date_local < TIMESTAMP '2025-09-01'
"""

SPEED_VS_CADENCE_SQL = "SELECT id, average_speed, average_cadence FROM activities"
ELEVATION_GAIN_VS_CADENCE_SQL = "SELECT id, total_elevation_gain, average_cadence FROM activities"
HEART_RATE_VS_ELEVATION_SQL = "SELECT id, average_heart_rate, elev_high FROM activities"
MAX_HEART_RATE_VS_SPEED_SQL = "SELECT id, max_heart_rate, max_speed FROM activities"

FILTERED_TOTALS_SQL = """
SELECT count(id)::BIGINT AS total_activities, sum(distance) AS total_distance,
       max(average_speed) AS max_average_speed
FROM activities
WHERE type = 'Run' AND start_date_local >= TIMESTAMP '2025-01-01'
  AND start_date_local < TIMESTAMP '2026-01-01'
"""

MONTHLY_DISTANCE_BY_TYPE_SQL = """
SELECT type, date_trunc('month', start_date AT TIME ZONE 'UTC') AS month,
       sum(distance) AS total_distance, count(*)::BIGINT AS activities
FROM activities GROUP BY 1, 2
"""

WEEKLY_TRAINING_LOAD_SQL = """
SELECT athlete_id, date_trunc('week', start_date_local)::DATE AS week_start,
       count(*)::BIGINT AS activities, count(DISTINCT start_date_local::DATE)::INTEGER AS active_days,
       coalesce(sum(distance), 0) AS distance_km, coalesce(sum(moving_time), 0) AS moving_minutes
FROM activities
WHERE athlete_id IS NOT NULL AND start_date_local IS NOT NULL
GROUP BY 1, 2
"""

MONTHLY_LEADERBOARD_SQL = """
WITH totals AS (
  SELECT date_trunc('month', start_date AT TIME ZONE 'UTC')::DATE AS month, type, athlete_id,
         sum(distance) AS distance_km
  FROM activities
  WHERE athlete_id IS NOT NULL AND start_date IS NOT NULL AND distance IS NOT NULL
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month, type ORDER BY distance_km DESC, athlete_id) AS rank
  FROM totals
)
SELECT month, type, rank::INTEGER AS rank, athlete_id, distance_km FROM ranked WHERE rank <= 10
"""

PERSONAL_BESTS_SQL = """
WITH a AS (SELECT * FROM activities WHERE athlete_id IS NOT NULL),
far AS (
  SELECT athlete_id, sport_type, distance AS longest_km, id AS longest_id,
         row_number() OVER (PARTITION BY athlete_id, sport_type
                            ORDER BY distance DESC NULLS LAST, start_date ASC NULLS LAST, id) AS r
  FROM a
), fast AS (
  SELECT athlete_id, sport_type, average_speed AS fastest_speed, id AS fastest_id,
         row_number() OVER (PARTITION BY athlete_id, sport_type
                            ORDER BY average_speed DESC NULLS LAST, start_date ASC NULLS LAST, id) AS r
  FROM a
), longest AS (
  SELECT athlete_id, sport_type, max(moving_time) AS longest_minutes FROM a GROUP BY 1, 2
)
SELECT l.athlete_id, l.sport_type, far.longest_km,
       CASE WHEN far.longest_km IS NULL THEN NULL ELSE far.longest_id END AS longest_id,
       l.longest_minutes, fast.fastest_speed,
       CASE WHEN fast.fastest_speed IS NULL THEN NULL ELSE fast.fastest_id END AS fastest_id
FROM longest l
JOIN far ON far.athlete_id = l.athlete_id AND far.sport_type IS NOT DISTINCT FROM l.sport_type AND far.r = 1
JOIN fast ON fast.athlete_id = l.athlete_id AND fast.sport_type IS NOT DISTINCT FROM l.sport_type AND fast.r = 1
"""

# Day totals shared by the streak statements: one row per athlete and local day.
_DAYS_CTE = """
days AS (
  SELECT athlete_id, start_date_local::DATE AS day, count(*) AS n, sum(distance) AS km
  FROM activities WHERE athlete_id IS NOT NULL AND start_date_local IS NOT NULL
  GROUP BY 1, 2
)"""

ATHLETE_ACTIVITY_SPAN_SQL = f"""
WITH {_DAYS_CTE}, s AS (SELECT athlete_id, min(day) AS f, max(day) AS l FROM days GROUP BY 1)
SELECT athlete_id, f AS first_activity, year(f)::INTEGER AS first_year, weekofyear(f)::INTEGER AS first_week,
       l AS last_activity, year(l)::INTEGER AS last_year, weekofyear(l)::INTEGER AS last_week
FROM s
"""

MISSED_DAYS_SQL = f"""
WITH {_DAYS_CTE}, s AS (SELECT athlete_id, min(day) AS f, max(day) AS l FROM days GROUP BY 1),
spine AS (
  SELECT athlete_id, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS cal_date FROM s
)
SELECT sp.athlete_id, sp.cal_date, year(sp.cal_date)::INTEGER AS cal_year,
       weekofyear(sp.cal_date)::INTEGER AS cal_week_of_year,
       (dayofweek(sp.cal_date) + 1)::INTEGER AS cal_day_of_week
FROM spine sp
WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.athlete_id = sp.athlete_id AND d.day = sp.cal_date)
"""

MISSED_WEEKS_SQL = f"""
WITH {_DAYS_CTE}, w AS (SELECT DISTINCT athlete_id, date_trunc('week', day)::DATE AS wk FROM days),
s AS (SELECT athlete_id, min(wk) AS f, max(wk) AS l FROM w GROUP BY 1),
spine AS (
  SELECT athlete_id, unnest(generate_series(f, l, INTERVAL 7 DAY))::DATE AS wk FROM s
)
SELECT sp.athlete_id, sp.wk AS week_start_date, (sp.wk + 6)::DATE AS week_end_date
FROM spine sp
JOIN s ON s.athlete_id = sp.athlete_id
WHERE sp.wk > s.f AND sp.wk < s.l
  AND NOT EXISTS (SELECT 1 FROM w WHERE w.athlete_id = sp.athlete_id AND w.wk = sp.wk)
"""

# Monday-week islands: a new island starts where the previous active week is
# more than seven days back.
_ISLANDS_CTE = f"""
{_DAYS_CTE}, weeks AS (
  SELECT athlete_id, date_trunc('week', day)::DATE AS wk, sum(n) AS n, sum(km) AS km,
         min(day) AS first_day, max(day) AS last_day
  FROM days GROUP BY 1, 2
), marked AS (
  SELECT *, CASE WHEN lag(wk) OVER (PARTITION BY athlete_id ORDER BY wk) IS NULL
                   OR wk - lag(wk) OVER (PARTITION BY athlete_id ORDER BY wk) > 7 THEN 1 ELSE 0 END AS new
  FROM weeks
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY athlete_id ORDER BY wk ROWS UNBOUNDED PRECEDING) AS island
  FROM marked
), islands AS (
  SELECT athlete_id, island, min(wk) AS first_wk, max(wk) AS last_wk, count(*) AS weeks,
         sum(n)::BIGINT AS n, sum(km) AS km, min(first_day) AS first_day, max(last_day) AS last_day,
         max(island) OVER (PARTITION BY athlete_id) AS last_island
  FROM numbered GROUP BY athlete_id, island
), bounded AS (
  SELECT *, CASE WHEN island = 1 THEN first_day ELSE (first_wk - 1)::DATE END AS s,
            CASE WHEN island = last_island THEN last_day ELSE (last_wk + 7)::DATE END AS e
  FROM islands
)"""

ATHLETE_STREAKS_SQL = f"""
WITH {_ISLANDS_CTE}
SELECT athlete_id, s AS streak_start_date, e AS streak_end_date, n AS no_of_activities,
       round(km::DECIMAL(38, 8), 2)::DOUBLE AS total_distance_covered
FROM bounded
"""

ATHLETE_TOP_STREAKS_SQL = f"""
WITH {_ISLANDS_CTE}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY n DESC, s) AS r FROM bounded
)
SELECT athlete_id, s AS streak_start_date, e AS streak_end_date, n AS no_of_activities,
       round(km::DECIMAL(38, 8), 2)::DOUBLE AS total_distance_covered, r::INTEGER AS streak_rank
FROM ranked WHERE r <= 5
"""

CURRENT_STREAKS_SQL = f"""
WITH {_ISLANDS_CTE}
SELECT athlete_id, s AS streak_start_date, last_day AS last_activity_date, weeks::INTEGER AS weeks,
       n AS no_of_activities, round(km::DECIMAL(38, 8), 2)::DOUBLE AS total_distance_covered
FROM bounded WHERE island = last_island
"""


def _calendar_streaks_sql(group: str, where: str) -> str:
    """Calendar-keyed streak intervals per ``group`` (an expression), as in the dashboard."""
    return f"""
WITH days AS (
  SELECT {group} AS g, start_date_local::DATE AS day, count(*) AS n, sum(distance) AS km
  FROM activities WHERE start_date_local IS NOT NULL {where}
  GROUP BY 1, 2
), s AS (SELECT g, min(day) AS f, max(day) AS l FROM days GROUP BY g),
cal AS (
  SELECT unnest(generate_series(DATE '2024-01-01',
                                make_date((SELECT max(year(l)) FROM s)::BIGINT, 12, 31), INTERVAL 1 DAY))::DATE AS d
), keyed AS (SELECT d, year(d) AS y, weekofyear(d) AS w FROM cal),
bounds AS (SELECT y, w, min(d) AS kstart, max(d) AS kend FROM keyed GROUP BY y, w),
missed AS (
  SELECT s.g, k.y, k.w
  FROM s JOIN keyed k ON k.d BETWEEN s.f AND s.l
  WHERE NOT EXISTS (SELECT 1 FROM days x WHERE x.g = s.g AND x.day = k.d)
  GROUP BY s.g, k.y, k.w HAVING count(*) = 7
), boundaries AS (
  SELECT m.g, m.y, m.w, 1 AS tie, b.kstart AS bstart, b.kend AS bend
  FROM missed m JOIN bounds b ON b.y = m.y AND b.w = m.w
  UNION ALL SELECT g, year(f), weekofyear(f), 0, NULL, f FROM s
  UNION ALL SELECT g, year(l), weekofyear(l), 2, l, NULL FROM s
), paired AS (
  SELECT g, bend AS e, lead(bstart) OVER (PARTITION BY g ORDER BY y, w, tie) AS st FROM boundaries
), intervals AS (SELECT DISTINCT g, e, st FROM paired WHERE e IS NOT NULL AND st IS NOT NULL)
SELECT i.g, i.e AS streak_start_date, i.st AS streak_end_date, sum(d.n)::BIGINT AS no_of_activities,
       round(sum(d.km)::DECIMAL(38, 8), 2)::DOUBLE AS total_distance_covered
FROM intervals i JOIN days d ON d.g = i.g AND d.day BETWEEN i.e AND i.st
GROUP BY i.g, i.e, i.st
"""


ATHLETE_STREAKS_CALENDAR_SQL = f"""
SELECT g AS athlete_id, streak_start_date, streak_end_date, no_of_activities, total_distance_covered
FROM ({_calendar_streaks_sql("athlete_id", "AND athlete_id IS NOT NULL")})
"""

ATHLETE_TOP_STREAKS_CALENDAR_SQL = f"""
SELECT athlete_id, row_number() OVER (
         PARTITION BY athlete_id ORDER BY no_of_activities DESC, streak_start_date, streak_end_date
       )::INTEGER AS streak_rank, streak_start_date, streak_end_date, no_of_activities, total_distance_covered
FROM ({ATHLETE_STREAKS_CALENDAR_SQL})
QUALIFY streak_rank <= 5
"""

ACTIVITY_HIGHLIGHTS_SQL = """
WITH a AS (
  SELECT id, athlete_id, type, start_date, average_speed, average_heart_rate FROM activities
  WHERE type IS NOT NULL AND start_date IS NOT NULL AND average_speed IS NOT NULL
)
SELECT a.id, a.athlete_id, max(p.start_date) FILTER (p.average_speed >= a.average_speed) AS last_as_fast,
       count(p.id) > 0 AND count(*) FILTER (p.average_speed >= a.average_speed) = 0 AS new_record,
       avg(p.average_speed) FILTER (p.start_date >= a.start_date - INTERVAL 720 HOUR) AS month_speed,
       avg(p.average_heart_rate) FILTER (p.start_date >= a.start_date - INTERVAL 720 HOUR) AS month_heart_rate
FROM a LEFT JOIN a p ON p.athlete_id = a.athlete_id AND p.type = a.type AND p.start_date < a.start_date
GROUP BY a.id, a.athlete_id, a.average_speed, a.start_date
"""

ACTIVITY_STREAKS_SQL = f"""
SELECT streak_start_date, streak_end_date, no_of_activities, total_distance_covered
FROM ({_calendar_streaks_sql("0", "")})
ORDER BY no_of_activities DESC, streak_start_date, streak_end_date
LIMIT 5
"""
