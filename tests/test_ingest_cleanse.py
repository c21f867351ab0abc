"""Landing, typing, de-duplication and upserts on hand-built raw rows.

Payloads here are made up for the tests, including broken and odd ones.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pacepark.operators import cleanse, ingest, storage, windows
from pacepark.session import new_work_dir

UTC = dt.timezone.utc
LANDING = "athlete_activities string, run_date date, run_time timestamp"


def activity(id_, start="2024-03-31T20:00:00Z", local="2024-04-01T01:30:00Z", **extra):
    obj = {"id": id_, "athlete": {"id": 7}, "map": {"id": "m1"}, "name": "Morning run", "type": "Run",
           "sport_type": "TrailRun", "distance": 5015.0, "moving_time": 1810, "elapsed_time": 1900,
           "start_date": start, "start_date_local": local, "utc_offset": 19800.0, "commute": False,
           "workout_type": None, "upload_id_str": "42"}
    obj.update(extra)
    return json.dumps(obj)


def run(day, hour=4, minute=30):
    return dt.datetime(day.year, day.month, day.day, hour, minute, tzinfo=UTC)


def test_typed_fields_and_units(spark):
    raw = spark.createDataFrame([(activity(1, distance="5015.3"), dt.date(2024, 4, 7), run(dt.date(2024, 4, 7)))], LANDING)
    r = cleanse.latest_activities(raw).collect()[0]
    assert (r.id, r.athlete_id, r.map_id, r.upload_id, r.distance, r.moving_time, r.elapsed_time, r.utc_offset) == (
        1, 7, "m1", "42", 5.02, 30.17, 31.67, 19800)
    assert r.start_date_local == dt.datetime(2024, 4, 1, 1, 30)
    assert r.is_commute is False and r.workout_type is None and r.average_heart_rate is None


def test_latest_fetch_wins_and_order_does_not_matter(spark):
    d1, d2 = dt.date(2024, 4, 7), dt.date(2024, 4, 14)
    rows = [(activity(1, kudos_count=1), d1, run(d1)), (activity(1, kudos_count=5), d2, run(d2)),
            (activity(1, kudos_count=5), d2, run(d2)),
            (activity(2, start="2024-04-01T10:00:00Z", kudos_count=9), d1, run(d1)),
            (activity(2, start="2024-04-01T09:00:00Z", kudos_count=3), d2, run(d2))]
    a = {r.id: r.kudos_count for r in cleanse.latest_activities(spark.createDataFrame(rows, LANDING)).collect()}
    b = {r.id: r.kudos_count for r in cleanse.latest_activities(spark.createDataFrame(rows[::-1], LANDING)).collect()}
    # Later start beats later fetch (an earlier corrected start loses).
    assert a == b == {1: 5, 2: 9}


def test_profile_newest_updated_at_wins_within_run_date(spark):
    day = dt.date(2024, 4, 7)
    p1 = json.dumps({"id": 7, "firstname": " Ada ", "city": "Town ", "updated_at": "2024-03-01T09:00:00Z"})
    p2 = json.dumps({"id": 7, "firstname": "Old", "updated_at": "2024-02-01T09:00:00Z"})
    raw = spark.createDataFrame([(p1, day, run(day, 4)), (p2, day, run(day, 5))],
                                "athlete_profile string, run_date date, run_time timestamp")
    r = cleanse.latest_profiles_by_run(raw).collect()[0]
    assert (r.first_name, r.city) == ("Ada", "Town")


def _responses(spark, rows):
    return spark.createDataFrame(rows, "response_id bigint, run_id bigint, athlete_id int, after_epoch bigint, "
                                       "before_epoch bigint, per_page int, status_code int, body string, fetched_at timestamp")


def test_response_landing_rules(spark):
    rt = dt.datetime(2024, 3, 10, tzinfo=UTC)
    runs = spark.createDataFrame(
        [(1, "activities_raw", 7, "I", rt.date(), rt), (2, "activities_raw", 7, "x", rt.date(), rt)],
        "run_id bigint, job_name string, athlete_id int, load_type string, run_date date, run_time timestamp")
    window = json.dumps([json.loads(activity(11, start="2024-03-02T23:59:00Z")),
                         json.loads(activity(12, start="2024-03-03T00:00:00Z")),
                         json.loads(activity(13, start="2024-03-10T00:00:00Z"))])
    now = dt.datetime(2024, 3, 10, tzinfo=UTC)
    responses = _responses(spark, [
        (1, 1, 7, 0, 0, None, 200, "[]", now), (2, 1, 7, 0, 0, None, 200, window, now),
        (3, 1, 7, 0, 0, None, 429, '{"message": "Rate Limit Exceeded"}', now),
        (4, 1, 7, 0, 0, None, 200, '[{"id": 1', now), (5, 2, 7, 0, 0, None, 200, window, now),
        (6, 9, 7, 0, 0, None, 200, window, now), (7, 1, 7, 0, 0, None, 200, '{"id": 5}', now)])
    kept = [(r.source_id, r.position) for r in ingest.activity_elements(responses, runs).collect()]
    assert kept == [(2, 1)]
    reasons = {r.response_id: r.reason for r in ingest.rejected_responses(responses, runs).collect()}
    assert reasons == {3: "status", 4: "unparsable", 5: "bad_load_type", 6: "unknown_run", 7: "not_array"}


def test_backfill_windows_example(spark):
    runs = spark.createDataFrame(
        [(1, "activities_raw", 7, "F", dt.datetime(2024, 7, 19, tzinfo=UTC)),
         (2, "activities_raw", 7, "F", dt.datetime(2024, 7, 19, 0, 0, 1, tzinfo=UTC))],
        "run_id bigint, job_name string, athlete_id int, load_type string, run_time timestamp")
    got = {}
    for r in windows.backfill_windows(runs).collect():
        got.setdefault(r.run_id, []).append((dt.datetime.fromtimestamp(r.after_epoch, UTC).date(),
                                             dt.datetime.fromtimestamp(r.before_epoch, UTC).date()))
    assert sorted(got[1]) == [(dt.date(2024, 1, 1), dt.date(2024, 4, 10)), (dt.date(2024, 4, 10), dt.date(2024, 7, 19))]
    assert len(got[2]) == 3


def test_backfill_extract_keeps_first_page_only(spark):
    runs = spark.createDataFrame([(1, "activities_raw", 7, "F", dt.datetime(2024, 3, 1, tzinfo=UTC))],
                                 "run_id bigint, job_name string, athlete_id int, load_type string, run_time timestamp")
    base = dt.datetime(2024, 1, 2, tzinfo=UTC)
    acts = spark.createDataFrame(
        [(i, 7, base + dt.timedelta(minutes=i)) for i in range(150)] + [(999, 7, dt.datetime(2024, 3, 2, tzinfo=UTC))],
        "id bigint, athlete_id int, start_date timestamp")
    got = windows.backfill_extract(runs, acts).collect()
    # Brute force: the first 100 by start among those before the run time.
    assert sorted(r.id for r in got) == list(range(100))


def test_incremental_window_edges(spark):
    rt = dt.datetime(2024, 3, 10, tzinfo=UTC)
    runs = spark.createDataFrame([(1, "activities_raw", 7, "I", rt)],
                                 "run_id bigint, job_name string, athlete_id int, load_type string, run_time timestamp")
    acts = spark.createDataFrame(
        [(1, 7, dt.datetime(2024, 3, 2, 23, 59, tzinfo=UTC)), (2, 7, dt.datetime(2024, 3, 3, tzinfo=UTC)),
         (3, 7, rt), (4, 8, dt.datetime(2024, 3, 5, tzinfo=UTC)), (5, 7, None)],
        "id bigint, athlete_id int, start_date timestamp")
    assert [r.id for r in windows.incremental_window(runs, acts).collect()] == [2]


UPSERT = "id bigint, v string, run_date date"


def test_upsert_moves_rows_adds_columns_and_replays_cleanly(spark):
    work = new_work_dir(spark, "test-upsert")
    table = f"{work}/t"
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    storage.overwrite(spark.createDataFrame([(1, "a", d1), (2, "b", d2)], UPSERT), table, partition_by=["run_date"])
    source = spark.createDataFrame([(2, "b2", d3, "x"), (3, "c", d3, "y")], UPSERT + ", extra string")
    storage.merge_upsert(spark, table, source, f"{work}/s1")
    first = sorted(tuple(r) for r in storage.read(spark, table).select("id", "v", "run_date", "extra").collect())
    assert first == [(1, "a", d1, None), (2, "b2", d3, "x"), (3, "c", d3, "y")]
    assert storage.read(spark, table).where(F.col("run_date") == d2).count() == 0
    storage.merge_upsert(spark, table, source, f"{work}/s2")
    again = sorted(tuple(r) for r in storage.read(spark, table).select("id", "v", "run_date", "extra").collect())
    assert again == first


def test_upsert_refuses_repeated_source_keys(spark):
    work = new_work_dir(spark, "test-upsert-dup")
    table = f"{work}/t"
    storage.overwrite(spark.createDataFrame([(1, "a", dt.date(2024, 1, 1))], UPSERT), table, partition_by=["run_date"])
    dup = spark.createDataFrame([(2, "x", dt.date(2024, 1, 2)), (2, "y", dt.date(2024, 1, 2))], UPSERT)
    with pytest.raises(storage.DuplicateKeyError):
        storage.merge_upsert(spark, table, dup, f"{work}/s")


def test_replace_slice_with_nothing_empties_it(spark):
    work = new_work_dir(spark, "test-slice")
    table = f"{work}/t"
    storage.overwrite(spark.createDataFrame([(1, "a", dt.date(2024, 1, 1)), (2, "b", dt.date(2024, 1, 2))], UPSERT),
                      table, partition_by=["run_date"])
    storage.replace_slice(spark.createDataFrame([], UPSERT), table, dt.date(2024, 1, 2))
    assert [r.id for r in storage.read(spark, table).collect()] == [1]
    with pytest.raises(ValueError):
        storage.replace_slice(spark.createDataFrame([(3, "c", dt.date(2024, 1, 5))], UPSERT), table, dt.date(2024, 1, 2))


def test_update_by_key_inserts_nothing(spark):
    target = spark.createDataFrame([("7", "s", "old")], "athlete_id string, scope string, token string")
    updates = spark.createDataFrame([("7", "s", "new"), ("9", "s", "orphan")], "athlete_id string, scope string, token string")
    got = [tuple(r) for r in storage.update_by_key(target, updates, ["athlete_id", "scope"], ["token"]).collect()]
    assert got == [("7", "s", "new")]


def test_history_replay_grouped_equals_one_merge_per_date_and_resumes(spark):
    from pacepark import schemas
    from pacepark.plans import pipelines

    days = [dt.date(2024, 4, 7) + dt.timedelta(days=7 * k) for k in range(4)]
    raw_rows = []
    for k, day in enumerate(days):
        for i in range(3):
            # Ids overlap across dates; the later date must win whatever its start.
            start = f"2024-04-0{1 + (i + k) % 5}T08:00:00Z"
            raw_rows.append((activity(10 + i + k, start=start, local=start, kudos_count=k,
                                      average_speed=2.5, elev_high=100.0, elev_low=90.0, max_speed=4.0,
                                      total_elevation_gain=10.0, average_heartrate=140.0, max_heartrate=170.0),
                             day, run(day)))
    raw_rows.append(("{broken", days[0], run(days[0])))
    landing = spark.createDataFrame(raw_rows, LANDING)
    seed_rows = cleanse.latest_activities(landing.where(F.col("run_date") == days[0])).withColumn(
        "athlete_intelligence", F.lit("seed")).select(*schemas.ACTIVITY_COLUMNS)
    results = []
    for per_merge in (1, 3):
        work = new_work_dir(spark, f"test-replay-{per_merge}")
        table = f"{work}/activities"
        pipelines.materialize(seed_rows.withColumn("id", F.col("id") + 1000).unionByName(seed_rows), table)
        pipelines.replay_history(spark, landing, table, work, dates_per_merge=per_merge)
        assert pipelines.replay_history(spark, landing, table, work, dates_per_merge=per_merge) == []
        results.append(sorted(tuple(r) for r in storage.read(spark, table).select(
            "id", "kudos_count", "run_date", "run_time", "athlete_intelligence").collect()))
    assert results[0] == results[1]
    by_id = {r[0]: r for r in results[0]}
    assert by_id[11][1] == 1 and by_id[11][2] == days[1]
    assert by_id[11][3] == dt.datetime(2024, 4, 14, 4, 30, 40)
    assert by_id[1010][4] == "seed" and by_id[11][4] != "seed"


def test_history_replay_writes_no_partition_again_for_every_date(spark, monkeypatch):
    """Each later date fetches one more activity of the first again."""
    from pacepark import schemas
    from pacepark.plans import pipelines

    days = [dt.date(2024, 4, 7) + dt.timedelta(days=7 * k) for k in range(10)]
    raw = [(activity(i), days[0], run(days[0])) for i in range(10)]
    raw += [(activity(k, kudos_count=k), day, run(day)) for k, day in enumerate(days) if k]
    work = new_work_dir(spark, "test-replay-writes")
    table = f"{work}/activities"
    pipelines.materialize(spark.createDataFrame([], schemas.activity_schema()).union(
        cleanse.latest_activities(spark.createDataFrame(raw[:1], LANDING)).withColumn("note", F.lit("seed"))), table)
    landing = spark.createDataFrame(raw, LANDING)
    put = storage.put_change

    def stop(rows, path, name):
        if name == str(days[3]):
            raise RuntimeError("stopped")
        put(rows, path, name)

    with monkeypatch.context() as patch:
        patch.setattr(storage, "put_change", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            pipelines.replay_history(spark, landing, table, work)
    merged = {r.id: r.run_date for r in pipelines.replayed(spark, table).collect()}
    assert merged == {i: days[i] if i < 3 else days[0] for i in range(10)}
    assert pipelines.replay_history(spark, landing, table, work) == [str(d) for d in days[3:]]
    assert {r.id: r.run_date for r in storage.read(spark, table).collect()} == dict(enumerate(days))
    staged = [os.path.join(root, f) for root, _, files in os.walk(work) for f in files if "/staging-" in root and f.endswith(".parquet")]
    assert sum(pq.ParquetFile(f).metadata.num_rows for f in staged) <= 3 * 10


def test_runs_are_audited_against_their_responses(spark):
    now = dt.datetime(2024, 3, 10, tzinfo=UTC)
    runs = spark.createDataFrame(
        [(i, job, 7, load, now.date(), now) for i, job, load in
         ((1, "activities_raw", "I"), (2, "activities_raw", None), (3, "activities_raw", "F"), (4, "profile_raw", None))],
        "run_id bigint, job_name string, athlete_id int, load_type string, run_date date, run_time timestamp")
    bodies = [(1, 200, '[{"id": 1}, 2]'), (1, 200, "[]"), (1, 429, "[1]"), (1, 200, "[1"), (1, 200, "{}"), (2, 200, "[1]"), (9, 200, "[1]")]
    responses = _responses(spark, [(i, r, 7, 0, 0, None, s, b, now) for i, (r, s, b) in enumerate(bodies)])
    found = {r.run_id: (r.valid_load_type, r.responses, r.ok_responses, r.error_responses, r.activities_returned)
             for r in ingest.sync_run_audit(runs, responses).collect()}
    assert found == {1: (True, 5, 2, 3, 2), 2: (False, 1, 1, 0, 1), 3: (True, 0, 0, 0, 0)}
