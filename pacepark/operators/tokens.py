"""API token table operations: lookup, expiry, masking and write-back.

Token rows are keyed by (athlete_id, scope), compared as exact text. The
table is small per athlete, but every operation is a join or an aggregate,
so it runs the same for one athlete or millions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacepark.operators.ingest import ACTIVITIES_JOB

# Scopes the two fetch jobs need.
ACTIVITY_SCOPE = "read,activity:read_all"
PROFILE_SCOPE = "profile:read_all"
# Text shown in place of a hidden token.
MASK = "***-**-****"
KEY = ["athlete_id", "scope"]
# Parts that new keys are numbered in, each by a task of its own.
ID_PARTS = 1024


def is_expired(expires_at: Column, now_epoch: Column | int) -> Column:
    """Due for refresh: a non-zero expiry before ``now``; NULL and 0 never expire."""
    now = now_epoch if isinstance(now_epoch, Column) else F.lit(now_epoch)
    return F.coalesce((expires_at != 0) & (expires_at < now), F.lit(False))


def expired_tokens(tokens: DataFrame, now_epoch: int) -> DataFrame:
    return tokens.select("id", "athlete_id", "scope", "expires_at",
                         is_expired(F.col("expires_at"), now_epoch).alias("expired"))


def token_check(sync_runs: DataFrame, tokens: DataFrame, now_epoch: int) -> DataFrame:
    """For every run, the athlete's token for the job's scope and whether it expired.

    Several rows for one key resolve to the lowest id.
    """
    scope = F.when(F.col("job_name") == ACTIVITIES_JOB, F.lit(ACTIVITY_SCOPE)).otherwise(F.lit(PROFILE_SCOPE))
    runs = sync_runs.select(
        "run_id", F.col("athlete_id"), F.col("athlete_id").cast("string").alias("_key"), scope.alias("scope")
    )
    first = tokens.groupBy(F.col("athlete_id").alias("_key"), "scope").agg(
        F.min(F.struct("id", "expires_at")).alias("_t")
    )
    joined = runs.join(first, ["_key", "scope"], "left")
    found = F.col("_t.id").isNotNull()
    return joined.select(
        "run_id", "athlete_id", "scope", F.col("_t.id").alias("token_id"), found.alias("found"),
        (found & is_expired(F.col("_t.expires_at"), now_epoch)).alias("expired"),
    )


def mask_value(value: Column, viewer: Column, allowed: Sequence[str]) -> Column:
    """The value for an allowed viewer, the mask text for anyone else (NULL included)."""
    allowed_viewer = viewer.isin(*allowed) if allowed else F.lit(False)
    return F.when(F.coalesce(allowed_viewer, F.lit(False)), value).otherwise(F.lit(MASK))


def masked_tokens(tokens: DataFrame, allowed: Sequence[str], viewer: Column | str | None = None) -> DataFrame:
    """The token table with both tokens hidden from everyone but ``allowed``.

    ``viewer`` defaults to the session user.
    """
    who = F.current_user() if viewer is None else (viewer if isinstance(viewer, Column) else F.lit(viewer))
    return tokens.select(
        "id", "athlete_id", "scope",
        mask_value(F.col("access_token"), who, allowed).alias("access_token"),
        "expires_at",
        mask_value(F.col("refresh_token"), who, allowed).alias("refresh_token"),
    )


def latest_refreshes(refreshes: DataFrame) -> DataFrame:
    """Per key the latest refresh (then the one with the largest id), as a struct ``_r``."""
    return refreshes.groupBy(*KEY).agg(
        F.max(F.struct("refreshed_at", "refresh_id", "access_token", "refresh_token", "expires_at")).alias("_r")
    )


def new_enrolments(tokens: DataFrame, refreshes: DataFrame) -> DataFrame:
    """A token row with a new id for every key that ``refreshes`` holds and ``tokens`` doesn't.

    Ids go on from the largest stored one, without gaps. Keys are numbered
    within ``ID_PARTS`` parts, and each part starts where the ones before it
    end, so no task sees all keys. The same input gives the same ids. Refreshes
    without an athlete or a scope have no key and are left out.
    """
    whole_key = F.col("athlete_id").isNotNull() & F.col("scope").isNotNull()
    fresh = latest_refreshes(refreshes.where(whole_key)).join(tokens.select(*KEY), KEY, "left_anti")
    parts = fresh.withColumn("_part", F.pmod(F.xxhash64(*KEY), F.lit(ID_PARTS)))
    # One row per part: few enough for a single task.
    ahead = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_ahead"),
    )
    largest = F.greatest(tokens.agg(F.max("id")).scalar(), F.lit(0))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*KEY))
    numbered = parts.withColumn("_within", within).join(F.broadcast(ahead), "_part")
    return numbered.select(
        (largest + F.col("_ahead") + F.col("_within")).cast("bigint").alias("id"),
        *KEY, "_r.access_token", "_r.expires_at", "_r.refresh_token",
    )


def apply_refreshes(tokens: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Write issued tokens back by key: update matches, insert nothing.

    The latest refresh per key wins; every stored row of that key takes it.
    """
    joined = tokens.join(latest_refreshes(refreshes), KEY, "left")
    hit = F.col("_r").isNotNull()
    return joined.select(
        "id", "athlete_id", "scope",
        F.when(hit, F.col("_r.access_token")).otherwise(F.col("access_token")).alias("access_token"),
        F.when(hit, F.col("_r.expires_at")).otherwise(F.col("expires_at")).alias("expires_at"),
        F.when(hit, F.col("_r.refresh_token")).otherwise(F.col("refresh_token")).alias("refresh_token"),
    )
