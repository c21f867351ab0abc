"""Reruns, empty batches, folder tables and dominant run dates. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
from pyspark.sql import functions as F

from pacepark import schemas
from pacepark.functions.payload import number_text
from pacepark.operators import enrich, ingest, storage
from pacepark.plans import pipelines, streams
from pacepark.session import new_work_dir

DAY = dt.date(2026, 11, 8)
NOW = dt.datetime(2026, 11, 8, 4, 30, 40)


def test_number_text_keeps_all_digits(spark):
    values = [0.00012345678901234, 1e27, -1.5e-300, 1e300, 123456789.125, 0.0, -2.5e8]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", number_text(F.col("x")).alias("t"))
    for row in rows.collect():
        assert float(row.t) == row.x and "E" not in row.t and "." in row.t


def test_dominant_run_date_is_split_over_files(spark):
    path = f"{new_work_dir(spark, 'split')}/table"
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        rows = spark.range(300_000).selectExpr("id", "uuid() AS text", "DATE'2026-11-08' AS run_date")
        storage.overwrite(storage.clustered(rows), path, partition_by=["run_date"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = os.listdir(f"{path}/run_date=2026-11-08".removeprefix("file:"))
    assert sum(f.endswith(".parquet") for f in files) > 1


def test_landing_goes_on_after_an_empty_batch(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    responses = spark.read.parquet(f"{tables}/activity_responses.parquet")
    runs = spark.read.parquet(f"{tables}/sync_runs.parquet")
    work = new_work_dir(spark, "empty-batch")
    pipelines.land_activities(spark, responses.limit(0), runs, f"{work}/raw", f"{work}/rejects")
    for _ in range(2):  # a rerun adds nothing
        pipelines.land_activities(spark, responses, runs, f"{work}/raw", f"{work}/rejects")
        landed = storage.read(spark, f"{work}/raw")
        assert landed.count() == ingest.activity_elements(responses, runs).count() > 0
        refused = storage.read(spark, f"{work}/rejects_runs")
        assert refused.count() == ingest.rejected_runs(runs).count()


def test_profile_slice_of_refused_rows_is_empty(spark):
    raw = spark.createDataFrame([('{"message": "error"}', DAY, NOW)], "athlete_profile string, run_date date, run_time timestamp")
    work = new_work_dir(spark, "refused-profiles")
    assert pipelines.cleanse_profiles(spark, raw, f"{work}/profiles", f"{work}/rejects") == [str(DAY)]
    assert storage.read(spark, f"{work}/rejects").count() == 1


def test_profile_id_is_int(spark):
    from pacepark.operators import cleanse

    raw = spark.createDataFrame([('{"id": 7, "firstname": "A"}', DAY, NOW)], "athlete_profile string, run_date date, run_time timestamp")
    typed = cleanse.typed(cleanse.classify(raw, "athlete_profile"), schemas.PROFILE_FIELDS)
    assert dict(typed.dtypes)["id"] == "int"


def test_one_failing_prompt_fails_only_its_row():
    def model(prompts: pd.Series) -> pd.Series:
        if prompts.str.contains("bad").any():
            raise ValueError("refused")
        return prompts.map(lambda p: "" if "silent" in p else "fine")

    batch = pd.DataFrame({"id": [1, 2, 3, 4], "prompt": ["good", "bad", None, "silent"]})
    found = next(enrich._infer(model)(iter([batch])))
    assert found["athlete_intelligence"].tolist() == ["fine", None, None, None]
    assert found["error"].tolist() == [None, "ValueError: refused", None, "empty answer"]


def test_streams_read_folder_tables(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    folder = new_work_dir(spark, "folder-tables")
    for name in ("profile_responses", "activity_responses", "sync_runs"):
        spark.read.parquet(f"{tables}/{name}.parquet").repartition(3).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    for job in (streams.profile_raw_stream, streams.activities_raw_stream):
        one, parts = (sorted(repr(tuple(r)) for r in job(spark, d).collect()) for d in (tables, folder))
        assert one == parts and one


def test_upsert_stopped_at_any_move_is_completed_by_the_next(spark, monkeypatch):
    """One row moves to another date (its old date empties), one is updated, one is new."""
    d1, d2, d3 = (dt.date(2024, 1, n) for n in (1, 2, 3))
    schema = "id bigint, v string, run_date date"
    source = spark.createDataFrame([(2, "moved", d1), (3, "updated", d3), (4, "new", None)], schema)
    expected = [(1, "a", d1), (2, "moved", d1), (3, "updated", d3), (4, "new", None), (5, "e", d3)]
    move, finished = storage.move, False
    for stop_at in range(2, 20):
        work = new_work_dir(spark, "stopped-upsert")
        table = f"{work}/table"
        rows = [(1, "a", d1), (2, "b", d2), (3, "c", d3), (5, "e", d3)]
        storage.overwrite(spark.createDataFrame(rows, schema), table, partition_by=["run_date"])
        calls = []

        def stop(*args):
            calls.append(args)
            if len(calls) == stop_at:
                raise RuntimeError("stopped")
            move(*args)

        with monkeypatch.context() as patch:
            patch.setattr(storage, "move", stop)
            try:
                storage.merge_upsert(spark, table, source, f"{work}/staging")
                finished = True
            except RuntimeError:
                pass
        storage.finish_swap(spark, table)
        found = storage.read(spark, table).select("id", "v", "run_date").orderBy("id").collect()
        assert [tuple(r) for r in found] == expected
        if finished:
            break
    assert finished and stop_at > 5


def test_upsert_beside_its_stored_table(spark):
    """The stored rows stay where they are; only rewritten dates are written."""
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    schema = "id bigint, v string, run_date date"
    stored = spark.createDataFrame([(1, "a", d1), (2, "b", d2), (3, "c", None)], schema)
    path = f"{new_work_dir(spark, 'beside')}/table"
    source = spark.createDataFrame([(2, "new", d2)], schema)
    changed = storage.merge_upsert(spark, path, source, f"{path}-staging", stored=stored)
    assert changed == [d2] and storage.read(spark, path).count() == 1
    merged = storage.overlaid(spark, stored, path, changed).orderBy("id").collect()
    assert [tuple(r) for r in merged] == [(1, "a", d1), (2, "new", d2), (3, "c", None)]


def test_token_write_back_stopped_in_the_swap_loses_nothing(spark, monkeypatch):
    work = new_work_dir(spark, "stopped-tokens")
    schema = ", ".join(f"{n} {t}" for n, t in schemas.TOKEN_COLUMNS)
    tokens = [{"id": 1, "athlete_id": "7", "scope": "read", "access_token": "old", "expires_at": 5, "refresh_token": "r"}]  # made up
    storage.overwrite(spark.createDataFrame(tokens, schema), f"{work}/tokens")
    issued = spark.createDataFrame(
        [(1, "7", "read", "new", "s", 9, NOW)],
        "refresh_id bigint, athlete_id string, scope string, access_token string, refresh_token string, expires_at int, refreshed_at timestamp",
    )
    move, calls = storage.move, []

    def stop(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        move(*args)

    with monkeypatch.context() as patch:
        patch.setattr(storage, "move", stop)
        try:
            pipelines.write_back_tokens(spark, issued, f"{work}/tokens", work)
        except RuntimeError:
            pass
    assert len(calls) == 3
    storage.finish_swap(spark, f"{work}/tokens")
    assert [r.access_token for r in spark.read.parquet(f"{work}/tokens").collect()] == ["new"]


def test_every_declared_column_has_a_comment():
    from pacepark.plans import catalog

    for statement in catalog.table_ddl("db", "/tables").values():
        columns = [line for line in statement.splitlines() if line.startswith("  `")]
        assert columns and all(" COMMENT '" in line for line in columns)
