"""Physical-plan checks: pushdown, pruning, join strategy and Python-free hot paths."""

from __future__ import annotations

import os

import pytest

from pacepark.plans import dashboard, landing


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_filter_reaches_the_scan_and_columns_are_pruned(spark, tables):
    text = plan(dashboard.filtered_totals(spark, tables))
    pushed = text.split("PushedFilters: [", 1)[1].split("ReadSchema", 1)[0]
    assert "EqualTo(type,Run)" in pushed and "GreaterThanOrEqual(start_date_l" in pushed
    schema = text.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert sorted(c.split(":")[0] for c in schema.split(",")) == [
        "average_speed", "distance", "id", "start_date_local", "type"]


def test_calendar_streak_totals_use_an_equi_join(spark, tables):
    text = plan(dashboard.athlete_streaks_calendar(spark, tables))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


@pytest.mark.parametrize("name", ["activity_streaks", "athlete_streaks", "monthly_distance", "personal_bests"])
def test_dashboard_jobs_run_without_python(spark, tables, name):
    text = plan(getattr(dashboard, name)(spark, tables))
    assert "Python" not in text and "ArrowEval" not in text


def test_newest_version_is_limited_before_the_shuffle(spark, tables):
    df = landing.latest_activity(spark, tables)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("name", ["rejected_payloads", "approx_weekly_active_athletes", "sync_run_audit", "rejected_responses"])
def test_each_payload_is_parsed_once(spark, tables, name):
    assert plan(getattr(landing, name)(spark, tables)).count("parseJson") == 1


def test_late_arrivals_are_limited_before_the_shuffle(spark, tables):
    text = landing.late_arrivals(spark, tables)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text and "SortAggregate" not in text
