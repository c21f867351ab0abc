"""Profile versions, profiles at start, fitness, overlaps: small rows against plain Python.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from pacepark.operators import history, training

T0 = dt.datetime(2024, 1, 1)
PROFILE = "id int, run_date date, run_time timestamp, city string, weight float"
FIELDS = ["city", "weight"]


def snapshots(spark, rows):
    """Rows of (athlete, day number, city, weight), fetched at noon of the day."""
    made = [(a, (T0 + dt.timedelta(d)).date(), T0 + dt.timedelta(d, hours=12), c, w) for a, d, c, w in rows]
    return spark.createDataFrame(made, PROFILE)


def test_versions_fold_equal_snapshots(spark):
    rows = [(1, 0, "A", 60.0), (1, 7, "A", 60.0), (1, 14, None, 60.0), (1, 30, None, 60.0), (1, 31, "A", 60.0), (2, 3, None, None)]
    random.Random(1).shuffle(rows)
    found = sorted(history.profile_history(snapshots(spark, rows), FIELDS).collect())
    day = [(T0 + dt.timedelta(d)).date() for d in range(32)]
    assert [tuple(r) for r in found] == [
        (1, 1, day[0], day[13], 2, "A", 60.0), (1, 2, day[14], day[30], 2, None, 60.0), (1, 3, day[31], None, 1, "A", 60.0),
        (2, 1, day[3], None, 1, None, None),
    ]
    assert history.profile_history(snapshots(spark, rows).limit(0), FIELDS).count() == 0


def test_profile_at_start_takes_the_latest_not_after(spark):
    known = snapshots(spark, [(1, 1, "A", 60.0), (1, 2, None, 61.0), (1, 400, "B", 62.0)])
    noon = dt.timedelta(hours=12)
    starts = {
        1: (T0, None), 2: (T0 + dt.timedelta(1) + noon, "A"), 3: (T0 + dt.timedelta(2) + noon - dt.timedelta(microseconds=1), "A"),
        4: (T0 + dt.timedelta(399), None), 5: (T0 + dt.timedelta(4000), "B"), 6: (None, None),
    }
    acts = [(i, 1, s) for i, (s, _) in starts.items()] + [(7, 2, T0), (8, None, T0)]
    rows = spark.createDataFrame(acts, "id bigint, athlete_id int, start_date timestamp")
    found = {r.id: r for r in history.profile_at_start(rows, known, FIELDS).collect()}
    assert {i: found[i].city for i in starts} == {i: city for i, (_, city) in starts.items()}
    # An older snapshot doesn't fill the gap that the newest one has.
    assert (found[4].weight, found[4].profile_run_time) == (61.0, T0 + dt.timedelta(2) + noon)
    assert len(found) == 8 and found[7].profile_run_time is None
    later = known.unionByName(snapshots(spark, [(1, 5000, "C", 1.0)]))
    assert sorted(history.profile_at_start(rows, later, FIELDS).collect(), key=str) == sorted(found.values(), key=str)


def load_rows(spark, rows):
    return spark.createDataFrame(rows, "athlete_id int, start_date_local timestamp_ntz, moving_time double")


def test_fitness_matches_a_loop_over_many_years(spark):
    rng = random.Random(3)
    days = sorted({0, 9000, *(rng.randrange(9000) for _ in range(900))} - set(range(3000, 7800)))
    rows = [(1, T0 + dt.timedelta(d, hours=rng.randrange(24)), rng.choice([None, 0.0, 31.7, 300.0])) for d in days for _ in range(2)]
    found = sorted(training.fitness_and_fatigue(load_rows(spark, [*rows, (2, T0, 42.0), (2, None, 5.0), (None, T0, 5.0)])).collect())
    loads = defaultdict(float)
    for _, at, minutes in rows:
        loads[at.date()] += minutes or 0
    fitness = fatigue = 0.0
    for n in range(days[-1] + 1):
        day = (T0 + dt.timedelta(n)).date()
        load = loads.get(day, 0.0)
        fitness, fatigue = fitness + (load - fitness) / 42, fatigue + (load - fatigue) / 7
        assert tuple(found[n]) == (1, day, load, pytest.approx(fitness, rel=1e-9), pytest.approx(fatigue, rel=1e-9))
    assert [tuple(r) for r in found[days[-1] + 1 :]] == [(2, T0.date(), 42.0, pytest.approx(1.0), pytest.approx(6.0))]


def recordings(spark, rows):
    """Rows of (id, athlete, start minute, minutes)."""
    made = [(i, a, None if s is None else T0 + dt.timedelta(minutes=s), m) for i, a, s, m in rows]
    return spark.createDataFrame(made, "id bigint, athlete_id int, start_date timestamp, elapsed_time double")


def test_overlaps_chain_and_touching_ends_do_not(spark):
    long = 3 * 24 * 60.0
    rows = [(1, 1, 0, 30.0), (2, 1, 20, 30.0), (3, 1, 45, 10.0), (4, 1, 55, 5.0), (5, 2, 0, 30.0),
            (6, 3, 1000, long), (7, 3, 1001, 1.0), (8, 3, 1000 + 2880, 5.0), (9, 3, 1000 + int(long), 5.0),
            (10, 1, 5, None), (11, 1, None, 5.0), (12, 1, 5, 0.0), (13, 1, 5, -9.0), (14, 1, 5, 1e300), (15, None, 0, 9.0)]
    found = training.overlapping_recordings(recordings(spark, rows)).collect()
    minutes = {r.id: ((r.group_start - T0).total_seconds() / 60, (r.group_end - T0).total_seconds() / 60, r.recordings) for r in found}
    assert minutes == {**dict.fromkeys((1, 2, 3), (0, 55, 3)), **dict.fromkeys((6, 7, 8), (1000, 1000 + long, 3))}


def test_overlaps_of_a_busy_athlete(spark):
    rng = random.Random(5)
    rows = [(i, 1, rng.randrange(60_000), float(rng.choice([1, 20, 40, 3000 if i % 97 == 0 else 5]))) for i in range(1500)]
    want, group, end = {}, [], -1.0
    for i, _, start, length in [*sorted(rows, key=lambda r: r[2]), (None, 1, 1e9, 1.0)]:
        if start >= end:
            want |= {j: (group[0][1], end, len(group)) for j, _ in group if len(group) > 1}
            group = []
        group.append((i, start))
        end = max(end, start + length)
    found = training.overlapping_recordings(recordings(spark, rows)).collect()
    assert {r.id: ((r.group_start - T0).total_seconds() / 60, (r.group_end - T0).total_seconds() / 60, r.recordings) for r in found} == want
