"""Merging run dates in any order, enrolling tokens, reconciling full loads, inferring schemas.

All rows are made up for these tests, including broken and odd payloads.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json

from pyspark.sql import functions as F

from pacepark import schemas
from pacepark.operators import inferred, ingest, storage
from pacepark.plans import pipelines
from pacepark.session import new_work_dir
from tests.conftest import rows_of_spark
from tests.test_ingest_cleanse import LANDING, activity

DAYS = [dt.date(2024, 4, 7), dt.date(2024, 4, 14), dt.date(2024, 4, 21)]
NOON = dt.datetime(2024, 4, 14, 12)


def current_table(spark, rows):
    """A stored activities table of (id, name, run_date, run_time, note)."""
    path = f"{new_work_dir(spark, 'merge-orders')}/activities"
    made = spark.createDataFrame(rows, "id bigint, name string, run_date date, run_time timestamp, athlete_intelligence string")
    storage.overwrite(storage.add_missing_columns(made, spark.createDataFrame([], schemas.activity_schema())), path, ["run_date"])
    return path


def test_run_dates_merge_in_any_order_and_twice(spark):
    stored = [(1, "stored", DAYS[1], NOON, "note"), (2, "stored", DAYS[0], NOON, None), (9, "stored", DAYS[0], NOON, "kept")]
    landed = spark.createDataFrame(
        [(activity(1, name="old"), DAYS[0], NOON - dt.timedelta(7)), (activity(1, name="tie"), DAYS[1], NOON),
         (activity(2, name="old"), DAYS[0], NOON - dt.timedelta(7)), (activity(2, name="new"), DAYS[2], NOON + dt.timedelta(7)),
         # One run time on three run dates: the later start wins, then the smaller text.
         (activity(3, name="b"), DAYS[0], NOON), (activity(3, name="a"), DAYS[1], NOON),
         (activity(3, name="0", start="2024-03-30T20:00:00Z"), DAYS[2], NOON),
         ("{broken", DAYS[2], NOON), ('{"name": "no id"}', DAYS[0], NOON)], LANDING)
    want = {(1, "stored", DAYS[1], "note"), (2, "new", DAYS[2], None), (3, "a", DAYS[1], None), (9, "stored", DAYS[0], "kept")}
    for order in [*itertools.permutations(DAYS), (DAYS[2], DAYS[2], DAYS[0], DAYS[1], DAYS[0])][::2]:
        table, work = current_table(spark, stored), new_work_dir(spark, "merge-work")
        for day in order:
            pipelines.merge_run_dates(spark, landed.where(F.col("run_date") == day), table, work)
        rows = storage.read(spark, table)
        assert {tuple(r) for r in rows.select("id", "name", "run_date", "athlete_intelligence").collect()} == want
        assert rows.count() == len(want)
    refused = storage.read(spark, f"{work}/rejected_activities").select("reason").collect()
    assert sorted(r.reason for r in refused) == ["no_id", "unparsable"]
    assert pipelines.merge_run_dates(spark, landed, table, work) == []


def test_stopped_merge_is_completed(spark, monkeypatch):
    table, work = current_table(spark, [(1, "stored", DAYS[0], NOON, "note"), (2, "stored", DAYS[0], NOON, None)]), new_work_dir(spark, "stopped")
    landed = spark.createDataFrame([(activity(1, name="new"), DAYS[2], NOON + dt.timedelta(7))], LANDING)
    moves = []

    def stop_at_third(*args):
        moves.append(args)
        if len(moves) == 3:
            raise OSError("stopped")
        return move(*args)

    move = storage.move
    monkeypatch.setattr(storage, "move", stop_at_third)
    try:
        pipelines.merge_run_dates(spark, landed, table, work)
    except OSError:
        monkeypatch.setattr(storage, "move", move)
    assert len(moves) == 3
    pipelines.merge_run_dates(spark, landed, table, work)
    assert {tuple(r) for r in storage.read(spark, table).select("id", "name", "athlete_intelligence").collect()} == {(1, "new", "note"), (2, "stored", None)}


def test_enrolment_keeps_stored_ids_and_adds_nothing_twice(spark):
    table = f"{new_work_dir(spark, 'enrolment')}/tokens"
    stored = spark.createDataFrame([(7, "1", "read", "a", 0, "r"), (40, "1", "read", "b", None, "r")], schemas.ddl(schemas.TOKEN_COLUMNS))
    storage.overwrite(stored, table)
    issued = [(i, str(i // 2), scope, f"a{i}", "r", i, NOON + dt.timedelta(i % 2)) for i in range(60) for scope in ("read", "read ")]
    refreshes = spark.createDataFrame(
        [*issued, (99, None, "read", "a", "r", 1, NOON)],
        "refresh_id bigint, athlete_id string, scope string, access_token string, refresh_token string, expires_at int, refreshed_at timestamp")
    work = new_work_dir(spark, "enrolment-work")
    added = pipelines.enrol_tokens(spark, refreshes, table, work).collect()
    assert sorted(r.id for r in added) == list(range(41, 100))
    assert {(r.athlete_id, r.scope): r.access_token for r in added} == {
        (str(a), s): f"a{2 * a + 1}" for a in range(30) for s in ("read", "read ") if (a, s) != (1, "read")}
    assert pipelines.enrol_tokens(spark, refreshes, table, work).count() == 0
    kept = spark.read.parquet(table)
    assert kept.count() == 61 and rows_of_spark(kept.where("id <= 40")) == rows_of_spark(stored)


def test_only_short_pages_prove_that_an_activity_is_gone(spark):
    start = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    second = int(start.timestamp())
    runs = spark.createDataFrame(
        [(r, job, 7, load, start + dt.timedelta(300)) for r, job, load in
         ((1, "activities_raw", "F"), (2, "activities_raw", "F"), (3, "activities_raw", "f"), (4, "profile_raw", "F"), (5, "activities_raw", "F"))],
        "run_id bigint, job_name string, athlete_id int, load_type string, run_time timestamp")
    full = json.dumps([{"id": 1000 + i} for i in range(100)])
    odd = json.dumps([{"id": 1}, {"id": 1}, {"id": 50}, {"id": 2.5}, {"id": "3"}, 4, None, [{"id": 5}], {}])
    bodies = [(1, second, second + 86400, 200, odd), (1, 0, 2**60, 200, "{}"), (2, 0, 2**60, 200, full), (2, 0, 2**60, 429, "[]"),
              (3, 0, 2**60, 200, odd), (4, 0, 2**60, 200, odd), (5, -(2**60), 2**60, 200, "[]"), (5, 0, 2**60, 200, "[1,"), (6, 0, 2**60, 200, odd)]
    responses = spark.createDataFrame(bodies, "run_id bigint, after_epoch bigint, before_epoch bigint, status_code int, body string")
    at = {1: 0, 2: 0, 3: 86399, 4: 86400, 5: -1, 6: 301 * 86400, 8: -60 * 365 * 86400}
    acts = spark.createDataFrame(
        [*((i, 7, start + dt.timedelta(seconds=s)) for i, s in at.items()), (7, 8, start), (9, 7, None)], "id bigint, athlete_id int, start_date timestamp")
    found = {tuple(r) for r in ingest.full_load_reconciliation(runs, responses, acts).collect()}
    assert found == {
        (1, 50, 7, "not_stored"), (1, 2, 7, "not_at_source"), (1, 3, 7, "not_at_source"),
        *((2, 1000 + i, 7, "not_stored") for i in range(100)),
        *((5, i, 7, "not_at_source") for i in (1, 2, 3, 4, 5, 8)),
    }


def test_inferred_schema_keeps_every_key_and_value(spark):
    texts = [
        '{"n": 1, "N": 2.5, "r": {"x": 1, "X": null, "e": {}}, "mixed": 1, "whole": 1, "list": [1, "a"], "none": null, "a.b": 1, "": 1}',
        '{"n": 3, "mixed": {"z": 1}, "whole": 5.0, "r": {"x": 1e3}, "a": {"b": 2.5}, "big": 12345678901234567890, "we ird`": true, "1e5": 1}',
        '{"n": null, "mixed": [1], "list": []}', '{"n": 3, "mixed": null}', '{"n": 3, "mixed": null}', "[1]", "{broken", "null"]
    landing = spark.createDataFrame([(t,) for t in texts], "t string")
    rows, schema = inferred.parse_payloads(landing, "t")
    path = f"{new_work_dir(spark, 'typed')}/rows"
    storage.overwrite(rows, path)
    stored = spark.read.schema(rows.schema).parquet(path)
    assert stored.count() == 5 and sorted(r.mixed for r in stored.where("mixed IS NOT NULL").collect()) == ["1", "[1]", '{"z":1}']
    assert {r.path: (r.type, r.filled) for r in inferred.filled_paths(stored, schema).collect()} == {
        "n": ("bigint", 4), "N": ("double", 1), "r": ("object", 2), "r.x": ("double", 2), "r.X": ("string", 0), "r.e": ("object", 1),
        "mixed": ("string", 3), "whole": ("double", 2), "list": ("array", 2), "none": ("string", 0), "a": ("object", 1),
        "a.b": ("double", 2), "": ("bigint", 1), "big": ("double", 1), "we ird`": ("boolean", 1), "1e5": ("bigint", 1)}
    nothing, schema = inferred.parse_payloads(landing.where("t = '[1]'"), "t")
    assert nothing.count() == 0 and inferred.filled_paths(nothing, schema).count() == 0
