"""Dashboard and streak jobs against their reference SQL on the shared tables."""

from __future__ import annotations

import os

import pytest

from pacepark.plans import dashboard
from tests.conftest import duck, rows_of_duck, rows_of_spark

CASES = {
    "total_activities": dashboard.TOTAL_ACTIVITIES_SQL,
    "total_distance": dashboard.TOTAL_DISTANCE_SQL,
    "max_average_speed": dashboard.MAX_AVERAGE_SPEED_SQL,
    "monthly_distance": dashboard.MONTHLY_DISTANCE_SQL,
    "monthly_average_speed": dashboard.MONTHLY_AVERAGE_SPEED_SQL,
    "type_facet": dashboard.TYPE_FACET_SQL,
    "date_facet": dashboard.DATE_FACET_SQL,
    "athlete_totals": dashboard.ATHLETE_TOTALS_SQL,
    "athlete_monthly_distance": dashboard.ATHLETE_MONTHLY_DISTANCE_SQL,
    "filter_type": dashboard.FILTER_TYPE_SQL,
    "filter_date_range": dashboard.FILTER_DATE_RANGE_SQL,
    "speed_vs_cadence": dashboard.SPEED_VS_CADENCE_SQL,
    "elevation_gain_vs_cadence": dashboard.ELEVATION_GAIN_VS_CADENCE_SQL,
    "heart_rate_vs_elevation": dashboard.HEART_RATE_VS_ELEVATION_SQL,
    "max_heart_rate_vs_speed": dashboard.MAX_HEART_RATE_VS_SPEED_SQL,
    "filtered_totals": dashboard.FILTERED_TOTALS_SQL,
    "monthly_distance_by_type": dashboard.MONTHLY_DISTANCE_BY_TYPE_SQL,
    "weekly_training_load": dashboard.WEEKLY_TRAINING_LOAD_SQL,
    "monthly_leaderboard": dashboard.MONTHLY_LEADERBOARD_SQL,
    "personal_bests": dashboard.PERSONAL_BESTS_SQL,
    "athlete_activity_span": dashboard.ATHLETE_ACTIVITY_SPAN_SQL,
    "missed_days": dashboard.MISSED_DAYS_SQL,
    "missed_weeks": dashboard.MISSED_WEEKS_SQL,
    "athlete_streaks": dashboard.ATHLETE_STREAKS_SQL,
    "athlete_top_streaks": dashboard.ATHLETE_TOP_STREAKS_SQL,
    "current_streaks": dashboard.CURRENT_STREAKS_SQL,
    "athlete_streaks_calendar": dashboard.ATHLETE_STREAKS_CALENDAR_SQL,
    "athlete_top_streaks_calendar": dashboard.ATHLETE_TOP_STREAKS_CALENDAR_SQL,
    "activity_highlights": dashboard.ACTIVITY_HIGHLIGHTS_SQL,
    "activity_streaks": dashboard.ACTIVITY_STREAKS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"{tables} missing")
    got = rows_of_spark(getattr(dashboard, name)(spark, tables))
    want = rows_of_duck(duck(tables), CASES[name])
    assert got == want
