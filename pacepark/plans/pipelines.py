"""The sync jobs end to end: land, cleanse, enrich, upsert, replay and write back.

Library functions here take DataFrames and table paths; the ``*_job``
functions at the bottom run them against a folder of source tables, with
every written table under a fresh folder of the session's checkpoint root,
and return what they wrote, read back.

Written tables are laid out by ``run_date``. Every step that can be rerun
is idempotent: landing skips keys already landed, cleansing replaces its
own slice, model summaries are stored once per run date and reused, and a
history replay records each merged date so a restart resumes after it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacepark import schemas
from pacepark.operators import cleanse, enrich, ingest, storage, tokens
from pacepark.operators.cleanse import PAYLOAD_COLUMN
from pacepark.session import new_work_dir, use_utc
from pacepark.sources.tables import read_table

# Cleansed rows are stamped with the scheduled run time of their run date.
RUN_CLOCK = dt.time(4, 30, 40)

# Column of the current table that holds the payload a merged row was read from.
SOURCE_PAYLOAD = "source_payload"

# Landed rows as read back, also when a run landed none.
PROFILE_RAW_SCHEMA = "athlete_profile variant, run_time timestamp, run_date date"
ACTIVITY_RAW_SCHEMA = "athlete_activities variant, run_time timestamp, run_date date"


def run_time_of(day: dt.date) -> dt.datetime:
    """The scheduled run instant (UTC) of a run date."""
    return dt.datetime.combine(day, RUN_CLOCK, tzinfo=dt.timezone.utc)


def materialize(df: DataFrame, path: str, partition_by: str | None = storage.PARTITION) -> None:
    """Write ``df`` as a table laid out by ``partition_by`` (clustered files)."""
    if partition_by:
        storage.overwrite(storage.clustered(df, partition_by), path, partition_by=[partition_by])
    else:
        storage.overwrite(df, path)


def _new_only(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    if not storage.exists(spark, path):
        return rows
    # The schema is given: after a batch without rows the table has no file to infer it from.
    landed = storage.read(spark, path, rows.schema).select(*key)
    return rows.join(landed, key, "left_anti")


# Landing -------------------------------------------------------------------


def land_profiles(spark: SparkSession, responses: DataFrame, sync_runs: DataFrame,
                  raw_path: str, rejects_path: str) -> None:
    """Append usable profile bodies to the raw table; refused ones to rejects.

    Requests already landed are skipped, so a rerun adds nothing twice.
    """
    rows = _new_only(spark, ingest.profile_rows(responses, sync_runs), raw_path, ["request_id"])
    storage.append(storage.clustered(rows), raw_path)
    bad = _new_only(spark, ingest.rejected_profile_responses(responses, sync_runs), rejects_path,
                    ["request_id"])
    storage.append(bad, rejects_path, partition_by=())


def land_activities(spark: SparkSession, responses: DataFrame, sync_runs: DataFrame,
                    raw_path: str, rejects_path: str) -> None:
    """Append one raw row per kept activity element; refused responses to
    ``rejects_path`` and refused runs beside it, both with a reason.

    Elements already landed are skipped, so a restart after a stop neither
    loses nor repeats one.
    """
    rows = _new_only(spark, ingest.activity_elements(responses, sync_runs), raw_path,
                     ["source_id", "position"])
    storage.append(storage.clustered(rows), raw_path)
    bad = _new_only(spark, ingest.rejected_responses(responses, sync_runs), rejects_path,
                    ["response_id"])
    storage.append(bad, rejects_path, partition_by=())
    bad_runs = _new_only(spark, ingest.rejected_runs(sync_runs), f"{rejects_path}_runs", ["run_id"])
    storage.append(bad_runs, f"{rejects_path}_runs", partition_by=())


# Cleansing -----------------------------------------------------------------


def cleanse_profiles(spark: SparkSession, raw: DataFrame, table_path: str, rejects_path: str) -> list[str]:
    """Replace each run date's profile slice with its typed, newest profiles.

    All slices are written by one dynamic partition overwrite; a run date
    whose rows are all refused gets an empty slice.
    """
    classified = cleanse.classify(raw, "athlete_profile")
    typed = cleanse.typed(classified, schemas.PROFILE_FIELDS, keep=("run_date", "run_time"))
    latest = cleanse.latest_per_key(typed, ["id", "run_date"], cleanse.profile_order()).drop(PAYLOAD_COLUMN)
    out = latest.select(*schemas.PROFILE_COLUMNS)
    (
        storage.clustered(out).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", storage.COMPRESSION)
        .partitionBy(storage.PARTITION)
        .parquet(table_path)
    )
    bad = cleanse.rejected(classified, "athlete_profile", keep=("run_date", "run_time"))
    (
        bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(storage.PARTITION).parquet(rejects_path)
    )
    days = [r[0] for r in raw.select("run_date").distinct().collect()]
    written = {str(r[0]) for r in storage.read(spark, table_path, out.schema).select("run_date").distinct().collect()}
    storage.empty_partitions(
        spark, table_path, [d for d in days if str(d) not in written], out.drop("run_date").schema
    )
    return sorted(str(d) for d in days)


def stored_summaries(spark: SparkSession, rows: DataFrame, path: str, day: dt.date,
                     model: enrich.Model) -> DataFrame:
    """Model summaries ``(id, athlete_intelligence)`` for ``rows``, each written once and reused.

    Notes are kept by activity and prompt: a rerun calls the model only for
    activities that are new or changed, and again for calls that failed.
    """
    key = ["id", "prompt_hash"]
    schema = "id bigint, prompt_hash string, athlete_intelligence string, error string"
    slice_path = storage.partition_path(path, day)
    todo = rows.withColumn("prompt_hash", F.sha2(enrich.prompt_fields(rows), 256)).where("prompt_hash IS NOT NULL")
    wanted = todo.select(*key)
    if storage.exists(spark, slice_path):
        known = spark.read.schema(schema).parquet(slice_path).where("error IS NULL")
        todo = todo.join(known.select(*key), key, "left_anti")
    enrich.summarize(todo, model, carry=("prompt_hash",)).write.mode("append").parquet(slice_path)
    notes = spark.read.schema(schema).parquet(slice_path).where("error IS NULL").dropDuplicates(key)
    return wanted.join(notes, key).select("id", "athlete_intelligence")


def cleanse_activities(spark: SparkSession, landing: DataFrame, day: dt.date, table_path: str,
                       work_dir: str, model: enrich.Model = enrich.rule_based_model,
                       stored: DataFrame | None = None) -> list[dt.date | None]:
    """Merge one run date's raw activities into the current activities table.

    Types the slice, keeps the newest fetch per id, stamps the run, adds the
    model summary (one call per kept row) and upserts by id. Refused rows go
    to ``{work_dir}/rejected_activities`` with their reason.
    """
    use_utc(spark)
    raw = landing.where(F.col("run_date") == F.lit(day))
    classified = cleanse.classify(raw, "athlete_activities")
    bad = cleanse.rejected(classified, "athlete_activities", keep=("run_date", "run_time"))
    storage.replace_slice(bad, f"{work_dir}/rejected_activities", day)
    typed = cleanse.typed(classified, schemas.ACTIVITY_FIELDS, keep=("run_date", "run_time"))
    latest = cleanse.latest_per_key(typed, ["id"], cleanse.activity_order()).drop(PAYLOAD_COLUMN)
    stamped = latest.withColumns({
        "run_date": F.lit(day).cast("date"),
        "run_time": F.lit(run_time_of(day)).cast("timestamp"),
    })
    summaries = stored_summaries(spark, stamped, f"{work_dir}/summaries", day, model)
    source = stamped.join(summaries.select("id", "athlete_intelligence"), "id", "left").select(
        *schemas.ACTIVITY_COLUMNS
    )
    return storage.merge_upsert(
        spark, table_path, source, f"{work_dir}/staging-{uuid.uuid4().hex[:8]}", stored=stored
    )


def upsert_latest(spark: SparkSession, landing: DataFrame, table_path: str, work_dir: str,
                  stored: DataFrame | None = None) -> list[dt.date | None]:
    """Upsert the newest typed version of every landed activity; never delete.

    Stored summaries are kept for updated ids; new ids get none.
    """
    source = cleanse.latest_activities(landing).select(*schemas.ACTIVITY_SOURCE_COLUMNS)
    return storage.merge_upsert(
        spark, table_path, source, f"{work_dir}/staging-{uuid.uuid4().hex[:8]}",
        keep_on_update=["athlete_intelligence"], stored=stored,
    )


def merge_run_dates(spark: SparkSession, landing: DataFrame, table_path: str, work_dir: str,
                    stored: DataFrame | None = None) -> list[dt.date | None]:
    """Merge the run dates of ``landing`` into the current table so that the newest fetch of each id stays.

    A landed row replaces a stored one only if its ``run_time`` is later, so run
    dates may come in any order, in one call or many, and again: the table ends
    up the same. Of landed rows with one ``run_time`` the later start wins, then
    the smaller payload text; the table keeps that text in ``source_payload``
    (NULL for rows that were never replaced, which win every tie), because a run
    date merged later may bring the other row of a tie. Replaced rows keep their
    ``athlete_intelligence``. Refused rows go to ``{work_dir}/rejected_activities``
    with their reason. After a stop, call it again: it completes the swap and
    merges what is missing. ``stored`` is as in :func:`storage.merge_upsert`.
    """
    use_utc(spark)
    storage.finish_swap(spark, table_path)
    classified = cleanse.classify(landing, "athlete_activities")
    bad = cleanse.rejected(classified, "athlete_activities", keep=("run_date", "run_time"))
    (
        bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(storage.PARTITION).parquet(f"{work_dir}/rejected_activities")
    )
    newest_fetch = [
        F.col("run_time").desc_nulls_last(), F.col("start_date").desc_nulls_last(), F.col(PAYLOAD_COLUMN).asc(),
    ]
    landed = cleanse.latest_typed(classified, schemas.ACTIVITY_FIELDS, ["id"], newest_fetch, ["id", "start_date"])
    landed = landed.withColumnRenamed(PAYLOAD_COLUMN, SOURCE_PAYLOAD)
    current = storage.read(spark, table_path) if stored is None else stored
    if SOURCE_PAYLOAD not in current.columns:
        current = current.withColumn(SOURCE_PAYLOAD, F.lit(None).cast("string"))
    # Structs compare field by field with NULL first, so a missing time is the oldest.
    fetched, version = F.struct("run_time"), F.struct("run_time", "start_date")
    known = current.select("id", fetched.alias("_fetched"), version.alias("_version"), F.col(SOURCE_PAYLOAD).alias("_text"))
    newer = F.when(F.col("_text").isNull(), fetched > F.col("_fetched")).otherwise(
        (version > F.col("_version")) | (version.eqNullSafe(F.col("_version")) & (F.col(SOURCE_PAYLOAD) < F.col("_text")))
    )
    source = landed.join(known, "id", "left").where(F.col("_fetched").isNull() | newer)
    return storage.merge_upsert(
        spark, table_path, source.select(*schemas.ACTIVITY_SOURCE_COLUMNS, SOURCE_PAYLOAD),
        f"{work_dir}/staging-{uuid.uuid4().hex[:8]}", keep_on_update=["athlete_intelligence"], stored=stored,
    )


def last_merged_order() -> list[Column]:
    """Changes are named by run date: the last one merged wins, and any wins over the table."""
    return [F.col(storage.CHANGE).desc_nulls_last()]


def replay_history(spark: SparkSession, landing: DataFrame, table_path: str, work_dir: str,
                   model: enrich.Model = enrich.rule_based_model, dates_per_merge: int = 1) -> list[str]:
    """Merge every landed run date in ascending order onto the current table.

    The per-date work that does not depend on the table — typing, the newest
    fetch per (id, run date), refusals and one model call per kept row — is
    done once for all dates and stored by run date. The loop then merges
    each date's stored slice in order. ``dates_per_merge`` > 1 merges that
    many consecutive dates at once, taking per id the row of the latest of
    them: the merge has no recency check, so this equals merging them one
    by one. Merged dates are recorded under ``{work_dir}/merged_dates``; a
    rerun after a stop skips them and resumes with the next unmerged date.

    A run date fetches activities of many earlier ones again, so rewriting
    their partitions would write most of the table for every date. Each merge is
    therefore a change beside the table (:func:`replayed` reads the table as of
    the last merged date), and the table is rewritten once, after the last.
    """
    use_utc(spark)
    progress = f"{work_dir}/merged_dates"
    done = storage.notes(spark, progress)
    prepared = f"{work_dir}/replay_source"
    if not storage.exists(spark, f"{prepared}/_SUCCESS"):
        classified = cleanse.classify(landing, "athlete_activities")
        bad = cleanse.rejected(classified, "athlete_activities", keep=("run_date", "run_time"))
        storage.overwrite(bad, f"{work_dir}/rejected_activities", partition_by=["run_date"])
        typed = cleanse.typed(classified, schemas.ACTIVITY_FIELDS, keep=("run_date", "run_time"))
        per_date = cleanse.latest_per_key(typed, ["id", "run_date"], cleanse.activity_order())
        stamped = per_date.drop(PAYLOAD_COLUMN).withColumn(
            "run_time", F.to_utc_timestamp(F.make_timestamp_ntz(
                F.year("run_date"), F.month("run_date"), F.dayofmonth("run_date"),
                F.lit(RUN_CLOCK.hour), F.lit(RUN_CLOCK.minute), F.lit(RUN_CLOCK.second)), "UTC")
        )
        staged = f"{work_dir}/replay_typed"
        storage.overwrite(stamped, staged)
        typed_rows = spark.read.parquet(staged)
        notes = f"{work_dir}/replay_summaries"
        # One model call per kept (id, run date), stored before anything reads it.
        enrich.summarize(typed_rows, model, carry=("run_date",)).write.mode("overwrite").parquet(notes)
        summaries = spark.read.parquet(notes).select("id", "run_date", "athlete_intelligence")
        source = typed_rows.join(summaries, ["id", "run_date"], "left")
        materialize(source.select(*schemas.ACTIVITY_COLUMNS), prepared)
    source = storage.read(spark, prepared)
    days = sorted(str(r[0]) for r in source.select("run_date").distinct().collect() if r[0] is not None)
    todo = [d for d in days if d not in done]
    merged = []
    for i in range(0, len(todo), max(1, dates_per_merge)):
        group = todo[i:i + max(1, dates_per_merge)]
        rows = source.where(F.col("run_date").isin([dt.date.fromisoformat(d) for d in group]))
        if len(group) > 1:
            rows = cleanse.latest_per_key(rows, ["id"], [F.col("run_date").desc()])
        storage.put_change(rows.select(*schemas.ACTIVITY_COLUMNS), table_path, group[-1])
        for day in group:
            storage.note(spark, progress, day)
        merged.extend(group)

    def fold(changes: DataFrame) -> None:
        newest = cleanse.latest_per_key(changes, ["id"], last_merged_order()).drop(storage.CHANGE)
        storage.merge_upsert(spark, table_path, newest, f"{work_dir}/staging-{uuid.uuid4().hex[:8]}")

    storage.fold_changes(spark, table_path, source.select(*schemas.ACTIVITY_COLUMNS).schema, fold)
    return merged


def replayed(spark: SparkSession, table_path: str) -> DataFrame:
    """The current activities as of the last run date that :func:`replay_history` merged, also while it runs."""
    storage.finish_swap(spark, table_path)
    schema = storage.read(spark, table_path).select(*schemas.ACTIVITY_COLUMNS).schema
    return storage.read_current(spark, table_path, schema, last_merged_order())


def enrol_tokens(spark: SparkSession, refreshes: DataFrame, table_path: str, work_dir: str) -> DataFrame:
    """Append a row with an id of its own for every issued token whose key is not stored yet.

    Stored rows and their ids stay as they are. The new rows are written before
    they are appended, so they get their ids once. If the append stops half
    way, call it again: keys that arrived are stored by then, and the rest get
    higher ids. Returns the appended rows.
    """
    stored = storage.read(spark, table_path)
    staged = f"{work_dir}/enrolled-{uuid.uuid4().hex[:8]}"
    storage.overwrite(tokens.new_enrolments(stored, refreshes), staged)
    enrolled = spark.read.schema(schemas.struct(schemas.TOKEN_COLUMNS)).parquet(staged)
    storage.append(enrolled, table_path, partition_by=())
    return enrolled


def write_back_tokens(spark: SparkSession, refreshes: DataFrame, table_path: str, work_dir: str) -> None:
    """Apply issued tokens to the stored token table, replacing its rows."""
    storage.finish_swap(spark, table_path)
    staged = f"{work_dir}/tokens-{uuid.uuid4().hex[:8]}"
    storage.overwrite(tokens.apply_refreshes(storage.read(spark, table_path), refreshes), staged)
    storage.swap_in(spark, table_path, staged)


# Jobs over a folder of source tables --------------------------------------


def _activities_copy(spark: SparkSession, tables_dir: str, work: str) -> str:
    path = f"{work}/activities"
    materialize(read_table(spark, tables_dir, "activities"), path)
    return path


def _read_activities(spark: SparkSession, path: str) -> DataFrame:
    return storage.read(spark, path).select(*schemas.ACTIVITY_COLUMNS)


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "activity_landing").select(
        "athlete_activities", "run_date", "run_time"
    )


def profile_raw_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land profile responses into a raw table; return the landed rows."""
    use_utc(spark)
    work = new_work_dir(spark, "profile-raw")
    responses = spark.read.schema(schemas.PROFILE_RESPONSE_SCHEMA).parquet(
        f"{tables_dir}/profile_responses.parquet"
    )
    runs = spark.read.schema(schemas.SYNC_RUN_SCHEMA).parquet(f"{tables_dir}/sync_runs.parquet")
    land_profiles(spark, responses, runs, f"{work}/profile_raw", f"{work}/rejected_profile_responses")
    return storage.read(spark, f"{work}/profile_raw").select("request_id", "athlete_profile", "run_date", "run_time")


def activities_raw_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land activity responses into a raw table; return the landed rows."""
    use_utc(spark)
    work = new_work_dir(spark, "activities-raw")
    responses = spark.read.schema(schemas.ACTIVITY_RESPONSE_SCHEMA).parquet(
        f"{tables_dir}/activity_responses.parquet"
    )
    runs = spark.read.schema(schemas.SYNC_RUN_SCHEMA).parquet(f"{tables_dir}/sync_runs.parquet")
    land_activities(spark, responses, runs, f"{work}/activities_raw", f"{work}/rejected_responses")
    return storage.read(spark, f"{work}/activities_raw").select(
        "source_id", "position", "athlete_activities", "run_date", "run_time"
    )


def profile_cleanse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleanse every landed profile slice; return the profiles table."""
    use_utc(spark)
    work = new_work_dir(spark, "profile-cleanse")
    raw = read_table(spark, tables_dir, "profile_landing").select("athlete_profile", "run_date", "run_time")
    cleanse_profiles(spark, raw, f"{work}/profiles", f"{work}/rejected_profiles")
    return storage.read(spark, f"{work}/profiles").select(*schemas.PROFILE_COLUMNS)


def activities_cleanse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest landed run date into activities; return the merged table.

    The source table stays as it is: only rewritten run dates are stored anew.
    """
    use_utc(spark)
    work = new_work_dir(spark, "activities-cleanse")
    stored = read_table(spark, tables_dir, "activities")
    landing = _landing(spark, tables_dir)
    day = landing.agg(F.max("run_date")).collect()[0][0]
    changed = cleanse_activities(spark, landing, day, f"{work}/activities", work, stored=stored)
    return storage.overlaid(spark, stored, f"{work}/activities", changed).select(*schemas.ACTIVITY_COLUMNS)


def merge_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the newest version of every landed activity into activities; return the merged table.

    The source table stays as it is: only rewritten run dates are stored anew.
    """
    use_utc(spark)
    work = new_work_dir(spark, "merge-upsert")
    stored = read_table(spark, tables_dir, "activities")
    changed = upsert_latest(spark, _landing(spark, tables_dir), f"{work}/activities", work, stored=stored)
    return storage.overlaid(spark, stored, f"{work}/activities", changed).select(*schemas.ACTIVITY_COLUMNS)


def activities_out_of_order_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every landed run date into activities, newest fetch first; return the merged table.

    The order of run dates doesn't matter to the merge, so all of them go in at
    once. The source table stays as it is: only rewritten run dates are stored anew.
    """
    use_utc(spark)
    work = new_work_dir(spark, "out-of-order-merge")
    stored = read_table(spark, tables_dir, "activities")
    changed = merge_run_dates(spark, _landing(spark, tables_dir), f"{work}/activities", work, stored=stored)
    return storage.overlaid(spark, stored, f"{work}/activities", changed).select(*schemas.ACTIVITY_COLUMNS)


def activities_history_replay_job(spark: SparkSession, tables_dir: str, dates_per_merge: int = 1) -> DataFrame:
    """Replay every landed run date, in order, onto a copy of activities."""
    use_utc(spark)
    work = new_work_dir(spark, "history-replay")
    table = _activities_copy(spark, tables_dir, work)
    replay_history(spark, _landing(spark, tables_dir), table, work, dates_per_merge=dates_per_merge)
    return _read_activities(spark, table)


def activity_summaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model notes for every activity, stored before anything reads them."""
    use_utc(spark)
    work = new_work_dir(spark, "summaries")
    acts = read_table(spark, tables_dir, "activities")
    enrich.summarize(acts, enrich.rule_based_model).write.mode("overwrite").parquet(f"{work}/summaries")
    return spark.read.parquet(f"{work}/summaries")


def token_refresh_apply_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write issued tokens back into a copy of the token table; return it."""
    use_utc(spark)
    work = new_work_dir(spark, "token-refresh")
    table = f"{work}/tokens"
    materialize(read_table(spark, tables_dir, "athlete_tokens"), table, partition_by=None)
    write_back_tokens(spark, read_table(spark, tables_dir, "token_refreshes"), table, work)
    return spark.read.parquet(table).select(*[c for c, _ in schemas.TOKEN_COLUMNS])


def token_enrolment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append newly authorised athletes and scopes to a copy of the token table; return the new rows."""
    use_utc(spark)
    work = new_work_dir(spark, "token-enrolment")
    table = f"{work}/tokens"
    materialize(read_table(spark, tables_dir, "athlete_tokens"), table, partition_by=None)
    return enrol_tokens(spark, read_table(spark, tables_dir, "token_refreshes"), table, work)


def weekly_sync_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly chain for the latest scheduled run date.

    Lands that date's profile and activity responses (refused ones with their
    reason), cleanses the date's profile slice, merges the date's activities
    into the current table, then refreshes the streak table. Reads and writes
    only that date's slice of the raw tables. Returns the refreshed top streaks.
    """
    from pacepark.operators import streaks

    use_utc(spark)
    work = new_work_dir(spark, "weekly-sync")
    runs = spark.read.schema(schemas.SYNC_RUN_SCHEMA).parquet(f"{tables_dir}/sync_runs.parquet")
    day = runs.agg(F.max("run_date")).collect()[0][0]
    todays = runs.where(F.col("run_date") == F.lit(day))

    def of_the_day(name: str, payload: str) -> DataFrame:
        landed = read_table(spark, tables_dir, name).select(payload, "run_date", "run_time")
        return landed.where(F.col("run_date") == F.lit(day))

    responses = spark.read.schema(schemas.PROFILE_RESPONSE_SCHEMA).parquet(f"{tables_dir}/profile_responses.parquet")
    land_profiles(spark, responses, todays, f"{work}/profile_raw", f"{work}/rejected_profile_responses")
    fetched = storage.read(spark, f"{work}/profile_raw", PROFILE_RAW_SCHEMA).select(
        F.to_json("athlete_profile").alias("athlete_profile"), "run_date", "run_time")
    cleanse_profiles(spark, of_the_day("profile_landing", "athlete_profile").unionByName(fetched),
                     f"{work}/profiles", f"{work}/rejected_profiles")

    responses = spark.read.schema(schemas.ACTIVITY_RESPONSE_SCHEMA).parquet(f"{tables_dir}/activity_responses.parquet")
    land_activities(spark, responses, todays, f"{work}/activities_raw", f"{work}/rejected_responses")
    fetched = storage.read(spark, f"{work}/activities_raw", ACTIVITY_RAW_SCHEMA).select(
        F.to_json("athlete_activities").alias("athlete_activities"), "run_date", "run_time")
    stored = read_table(spark, tables_dir, "activities")
    changed = cleanse_activities(
        spark, of_the_day("activity_landing", "athlete_activities").unionByName(fetched), day,
        f"{work}/activities", work, stored=stored)
    merged = storage.overlaid(spark, stored, f"{work}/activities", changed)

    top = streaks.pooled_top_streaks(merged)
    storage.overwrite(top, f"{work}/activity_streaks")
    return spark.read.parquet(f"{work}/activity_streaks")


# Reference SQL (DuckDB) for the token write-back, over views named like the tables.
TOKEN_REFRESH_APPLY_SQL = """
WITH latest AS (
  SELECT athlete_id, scope, access_token, refresh_token, expires_at,
         row_number() OVER (PARTITION BY athlete_id, scope ORDER BY refreshed_at DESC, refresh_id DESC) AS r
  FROM token_refreshes
)
SELECT t.id, t.athlete_id, t.scope,
       CASE WHEN l.r IS NULL THEN t.access_token ELSE l.access_token END AS access_token,
       CASE WHEN l.r IS NULL THEN t.expires_at ELSE l.expires_at END AS expires_at,
       CASE WHEN l.r IS NULL THEN t.refresh_token ELSE l.refresh_token END AS refresh_token
FROM athlete_tokens t
LEFT JOIN latest l ON l.athlete_id = t.athlete_id AND l.scope = t.scope AND l.r = 1
"""
