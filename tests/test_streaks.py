"""Streak operators on small hand-built activity rows."""

from __future__ import annotations

import datetime as dt

import pytest

from pacepark.operators import streaks

SCHEMA = "id bigint, athlete_id int, start_date_local timestamp_ntz, distance double"


def acts(spark, rows, athlete=7):
    data = [
        (i, athlete, dt.datetime.fromisoformat(day) + dt.timedelta(hours=9), km)
        for i, (day, km) in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(data, SCHEMA)


def d(text):
    return dt.date.fromisoformat(text)


K1 = [("2024-03-05", 5.0), ("2024-03-07", 3.25), ("2024-03-12", 10.0), ("2024-03-27", 4.5),
      ("2024-03-27", 2.0), ("2024-04-16", 7.0)]
K1_WANT = [(d("2024-03-05"), d("2024-03-18"), 3, 18.25), (d("2024-03-24"), d("2024-04-01"), 2, 6.5),
           (d("2024-04-14"), d("2024-04-16"), 1, 7.0)]


def rows(df, cols=("streak_start_date", "streak_end_date", "no_of_activities", "total_distance_covered")):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("mode", ["iso", "calendar"])
def test_ordinary_gaps(spark, mode):
    df = acts(spark, K1)
    out = streaks.iso_streaks(df) if mode == "iso" else streaks.calendar_streaks(df)
    assert rows(out) == K1_WANT


def test_gap_across_new_year_differs_by_week_key(spark):
    df = acts(spark, [("2024-12-23", 1.0), ("2025-01-08", 2.0)])
    assert rows(streaks.calendar_streaks(df)) == [(d("2024-12-23"), d("2025-01-08"), 2, 3.0)]
    assert rows(streaks.iso_streaks(df)) == [
        (d("2024-12-23"), d("2024-12-30"), 1, 1.0), (d("2025-01-05"), d("2025-01-08"), 1, 2.0)]


def test_last_activity_in_next_years_week_one(spark):
    df = acts(spark, [("2024-12-23", 1.0), ("2024-12-30", 2.0)])
    assert rows(streaks.calendar_streaks(df)) == []
    assert rows(streaks.iso_streaks(df)) == [(d("2024-12-23"), d("2024-12-30"), 2, 3.0)]


@pytest.mark.parametrize("mode", ["iso", "calendar", "pooled"])
def test_single_activity(spark, mode):
    df = acts(spark, [("2024-03-05", 5.0)])
    fn = {"iso": streaks.iso_streaks, "calendar": streaks.calendar_streaks,
          "pooled": streaks.pooled_top_streaks}[mode]
    assert rows(fn(df)) == [(d("2024-03-05"), d("2024-03-05"), 1, 5.0)]


@pytest.mark.parametrize("fn", [streaks.iso_streaks, streaks.calendar_streaks, streaks.pooled_top_streaks,
                                streaks.missed_days, streaks.missed_weeks, streaks.current_streaks])
def test_empty_input(spark, fn):
    assert fn(spark.createDataFrame([], SCHEMA)).collect() == []


def test_odd_rows_are_ignored_or_kept_by_rule(spark):
    """NULL local starts drop out; NULL distance counts but adds nothing."""
    df = acts(spark, K1).unionByName(spark.createDataFrame(
        [(99, 7, None, 50.0), (100, 7, dt.datetime(2024, 3, 6, 23, 59), None)], SCHEMA))
    got = rows(streaks.iso_streaks(df))
    assert got[0] == (d("2024-03-05"), d("2024-03-18"), 4, 18.25)


def test_counts_add_up_and_athletes_are_independent(spark):
    a = acts(spark, K1, athlete=1)
    b = acts(spark, [("2024-03-05", 1.0), ("2024-05-05", 1.0)], athlete=2).selectExpr(
        "id + 100 as id", "athlete_id", "start_date_local", "distance")
    both = streaks.iso_streaks(a.unionByName(b))
    per = {r.athlete_id: 0 for r in both.collect()}
    for r in both.collect():
        per[r.athlete_id] += r.no_of_activities
    assert per == {1: 6, 2: 2}
    only_a = rows(streaks.iso_streaks(a))
    assert rows(both.where("athlete_id = 1")) == only_a


def test_top_streaks_rank_and_current(spark):
    df = acts(spark, K1)
    top = streaks.iso_top_streaks(df, top=2).collect()
    assert [(r.streak_rank, r.no_of_activities) for r in sorted(top, key=lambda r: r.streak_rank)] == [(1, 3), (2, 2)]
    cur = streaks.current_streaks(df).collect()[0]
    assert (cur.streak_start_date, cur.last_activity_date, cur.weeks, cur.no_of_activities) == (
        d("2024-04-14"), d("2024-04-16"), 1, 1)


def test_missed_weeks_and_days(spark):
    df = acts(spark, [("2024-03-05", 1.0), ("2024-03-20", 1.0)])
    weeks = [(r.week_start_date, r.week_end_date) for r in streaks.missed_weeks(df).collect()]
    assert weeks == [(d("2024-03-11"), d("2024-03-17"))]
    days = sorted(r.cal_date for r in streaks.missed_days(df).collect())
    assert len(days) == 14 and days[0] == d("2024-03-06") and days[-1] == d("2024-03-19")
