"""Calendar attributes, token operations and prompt building on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from pacepark.functions.payload import number_text
from pacepark.operators import calendar, enrich, tokens


def test_calendar_row_for_iso_week_one_in_december(spark):
    cal = calendar.calendar_dimension(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    assert cal.count() == 366
    r = cal.where(F.col("cal_date") == dt.date(2024, 12, 30)).collect()[0]
    assert (r.id, r.cal_day, r.cal_month, r.cal_year, r.cal_day_of_week, r.cal_day_name,
            r.cal_week_of_year, r.cal_month_name, r.cal_quarter, r.is_weekend, r.last_day_of_month) == (
        365, 30, 12, 2024, 2, "Mon", 1, "Dec", 4, False, dt.date(2024, 12, 31))


def test_calendar_empty_range(spark):
    assert calendar.calendar_dimension(spark, dt.date(2024, 2, 1), dt.date(2024, 1, 1)).count() == 0


TOKENS = "id bigint, athlete_id string, scope string, access_token string, expires_at int, refresh_token string"


def test_expiry_rules(spark):
    df = spark.createDataFrame(
        [(1, "7", "s", "a", None, "r"), (2, "7", "s", "a", 0, "r"), (3, "7", "s", "a", 99, "r"),
         (4, "7", "s", "a", 100, "r")], TOKENS)
    got = {r.id: r.expired for r in tokens.expired_tokens(df, 100).collect()}
    assert got == {1: False, 2: False, 3: True, 4: False}


def test_mask_hides_from_everyone_but_owners(spark):
    # Made-up token strings for the test.
    df = spark.createDataFrame([(1, "7", "s", "abc", 5, None)], TOKENS)
    owner = tokens.masked_tokens(df, ["owner@example.org"], "owner@example.org").collect()[0]
    other = tokens.masked_tokens(df, ["owner@example.org"], "someone@example.org").collect()[0]
    assert (owner.access_token, owner.refresh_token) == ("abc", None)
    assert (other.access_token, other.refresh_token) == (tokens.MASK, tokens.MASK)


def test_refresh_updates_matches_and_inserts_nothing(spark):
    # Made-up token strings for the test.
    stored = spark.createDataFrame(
        [(1, "7", "s", "old", 1, "r1"), (2, "7", "s", "old", 1, "r1"), (3, "8", "s", "keep", 2, "r2")], TOKENS)
    refreshes = spark.createDataFrame(
        [(10, "7", "s", "new1", "n1", 50, dt.datetime(2026, 1, 1)),
         (11, "7", "s", "new2", "n2", 60, dt.datetime(2026, 1, 2)),
         (12, "9", "s", "orphan", "o", 70, dt.datetime(2026, 1, 3))],
        "refresh_id bigint, athlete_id string, scope string, access_token string, refresh_token string, "
        "expires_at int, refreshed_at timestamp")
    got = {r.id: (r.access_token, r.expires_at, r.refresh_token) for r in tokens.apply_refreshes(stored, refreshes).collect()}
    assert got == {1: ("new2", 60, "n2"), 2: ("new2", 60, "n2"), 3: ("keep", 2, "r2")}


def test_token_check_lowest_id_and_missing(spark):
    stored = spark.createDataFrame(
        [(5, "7", tokens.ACTIVITY_SCOPE, "a", 10, "r"), (4, "7", tokens.ACTIVITY_SCOPE, "b", 0, "r")], TOKENS)
    runs = spark.createDataFrame(
        [(1, "activities_raw", 7), (2, "profile_raw", 7)], "run_id bigint, job_name string, athlete_id int")
    got = {r.run_id: (r.token_id, r.found, r.expired) for r in tokens.token_check(runs, stored, 100).collect()}
    assert got == {1: (4, True, False), 2: (None, False, False)}


PROMPT_SCHEMA = (
    "id bigint, average_speed double, elev_high double, elev_low double, max_speed double, "
    "moving_time double, sport_type string, total_elevation_gain double, average_heart_rate double, "
    "max_heart_rate double"
)


def test_prompt_text_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, 2.77, 120.0, 0.0, 4.1, 30.17, "Run", 40.0, 148.0, 171.0),
         (2, 2.77, 120.0, 0.0, 4.1, 30.17, "Run", 40.0, None, None)], PROMPT_SCHEMA)
    got = {r.id: r.prompt_fields for r in enrich.build_prompt(df).collect()}
    assert got[1] == ("average_speed: 2.77elev_high: 120.0elev_low: 0.0max_speed: 4.1moving_time: 30.17"
                      "sport_type: Runtotal_elevation_gain: 40.0average_heart_rate: 148.0max_heart_rate: 171.0")
    assert got[2] is None
    skipped = {r.id: r.prompt_fields for r in enrich.build_prompt(df, skip_nulls=True).collect()}
    assert skipped[2].count(": ") == 7


def test_large_and_small_numbers_stay_positional(spark):
    df = spark.createDataFrame([(1, 12345678.5), (2, 0.0001)], "id bigint, x double")
    got = {r.id: r.t for r in df.select("id", number_text(F.col("x")).alias("t")).collect()}
    assert got == {1: "12345678.5", 2: "0.0001"}


def test_summaries_call_model_only_for_complete_prompts(spark):

    def model(prompts: pd.Series) -> pd.Series:
        return prompts.map(lambda p: "note")

    df = spark.createDataFrame(
        [(1, 2.77, 120.0, 0.0, 4.1, 30.17, "Run", 40.0, 148.0, 171.0),
         (2, 2.77, 120.0, 0.0, 4.1, 30.17, "Run", 40.0, None, None)], PROMPT_SCHEMA)
    got = {r.id: (r.athlete_intelligence, r.error) for r in enrich.summarize(df, model).collect()}
    assert got == {1: ("note", None), 2: (None, None)}


def test_failed_model_call_sets_error(spark):
    def broken(prompts: pd.Series) -> pd.Series:
        raise RuntimeError("model unavailable")

    df = spark.createDataFrame([(1, 2.77, 120.0, 0.0, 4.1, 30.17, "Run", 40.0, 148.0, 171.0)], PROMPT_SCHEMA)
    r = enrich.summarize(df, broken).collect()[0]
    assert r.athlete_intelligence is None and "model unavailable" in r.error
