"""Typing and de-duplication of landed activity and profile payloads.

Raw tables keep one JSON payload per fetch. Cleansing parses each payload
once, splits off the rows that cannot become records (with a reason),
extracts the typed columns from a single field list, and keeps the newest
version per key with one ``row_number`` window. Spark plans that window as a
top-1 group limit on both sides of the shuffle on the key, so repeated
fetches are thinned out before they cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacepark.functions import payload
from pacepark.schemas import ACTIVITY_FIELDS, PROFILE_FIELDS, Field

PAYLOAD_COLUMN = "_payload"
VARIANT_COLUMN = "_variant"
REASON_COLUMN = "reason"


def classify(raw: DataFrame, text_col: str) -> DataFrame:
    """Parse the payload text once; add ``_variant``, ``_payload`` and ``reason``.

    ``reason`` is NULL for usable rows and names the refusal otherwise.
    """
    named = raw.withColumn(PAYLOAD_COLUMN, F.col(text_col))
    return payload.parsed(named, PAYLOAD_COLUMN, VARIANT_COLUMN).withColumn(
        REASON_COLUMN, payload.reject_reason(F.col(PAYLOAD_COLUMN), F.col(VARIANT_COLUMN))
    )


def typed(classified: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns of the usable rows, plus ``keep`` and the payload text."""
    usable = classified.where(F.col(REASON_COLUMN).isNull())
    return usable.select(
        *payload.extract_all(F.col(VARIANT_COLUMN), fields),
        *[F.col(c) for c in keep],
        F.col(PAYLOAD_COLUMN),
    )


def rejected(classified: DataFrame, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """The refused rows with their reason."""
    return classified.where(F.col(REASON_COLUMN).isNotNull()).select(
        F.col(text_col), *[F.col(c) for c in keep], F.col(REASON_COLUMN)
    )


def typed_activities(landing: DataFrame, text_col: str = "athlete_activities") -> DataFrame:
    """Every usable landed activity row, typed, with run columns and payload text."""
    return typed(classify(landing, text_col), ACTIVITY_FIELDS, keep=("run_date", "run_time"))


def typed_profiles(landing: DataFrame, text_col: str = "athlete_profile") -> DataFrame:
    """Every usable landed profile row, typed, with run columns and payload text."""
    return typed(classify(landing, text_col), PROFILE_FIELDS, keep=("run_date", "run_time"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order``.

    Written as ``row_number() == 1`` so the optimizer adds a partial top-1
    before the shuffle on ``keys``.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def activity_order() -> list[Column]:
    """Newest fetch first: latest start, then latest fetch, then smallest text."""
    return [
        F.col("start_date").desc_nulls_last(),
        F.col("run_time").desc_nulls_last(),
        F.col(PAYLOAD_COLUMN).asc_nulls_last(),
    ]


def profile_order() -> list[Column]:
    return [
        F.col("updated_at").desc_nulls_last(),
        F.col("run_time").desc_nulls_last(),
        F.col(PAYLOAD_COLUMN).asc_nulls_last(),
    ]


def latest_typed(classified: DataFrame, fields: Sequence[Field], keys: Sequence[str], order: Sequence[Column],
                 rank_by: Sequence[str], keep: Sequence[str] = ("run_date", "run_time")) -> DataFrame:
    """Newest usable version per key, typed, with ``keep`` and the payload text.

    Only the payload text and the columns that ``keys`` and ``order`` read
    (``rank_by`` names those among ``fields``) cross the shuffle. The other
    columns are read from the payloads that won.
    """
    usable = classified.where(F.col(REASON_COLUMN).isNull())
    ranked = latest_per_key(
        usable.select(
            *payload.extract_all(F.col(VARIANT_COLUMN), [f for f in fields if f.name in rank_by]),
            *keep, PAYLOAD_COLUMN,
        ),
        keys, order,
    )
    return typed(classify(ranked.select(*keep, PAYLOAD_COLUMN), PAYLOAD_COLUMN), fields, keep)


def latest_activities(landing: DataFrame) -> DataFrame:
    """Newest typed version of every landed activity (45 columns)."""
    classified = classify(landing.select("athlete_activities", "run_date", "run_time"), "athlete_activities")
    rows = latest_typed(classified, ACTIVITY_FIELDS, ["id"], activity_order(), ["id", "start_date"])
    return rows.drop(PAYLOAD_COLUMN)


def latest_profiles_by_run(landing: DataFrame) -> DataFrame:
    """One typed profile per (id, run_date): the newest ``updated_at`` wins."""
    rows = latest_per_key(typed_profiles(landing), ["id", "run_date"], profile_order())
    return rows.drop(PAYLOAD_COLUMN)


def latest_profiles(landing: DataFrame) -> DataFrame:
    """Newest typed profile of every athlete across all fetches."""
    rows = latest_per_key(typed_profiles(landing), ["id"], profile_order())
    return rows.drop(PAYLOAD_COLUMN)
