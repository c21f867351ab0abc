"""Per-activity summaries written by a caller-supplied model.

The prompt is built with built-in string functions. Model calls run as
Arrow-batched ``mapInPandas`` over the rows whose prompt is complete, so a
model sees a pandas Series of prompts per batch and the number of
concurrent callers is bounded by the partition count. Results, including a
per-row error message, are meant to be written out before anything else
reads them, so a re-evaluated plan never calls the model twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacepark.functions.payload import number_text
from pacepark.schemas import PROMPT_FIELDS
from pacepark.session import ship_package

# Fixed instructions sent ahead of the labelled fields.
INSTRUCTIONS = (
    "You are a running and cycling coach. From the activity figures below, write two or three "
    "short sentences for the athlete about their pace, the time they spent moving and their "
    "heart rate. Speeds are in metres per second, times in minutes, heights in metres and "
    "heart rates in beats per minute.\n"
)

Model = Callable[[pd.Series], pd.Series]


def _field_text(activities: DataFrame, name: str) -> Column:
    c = F.col(name)
    if dict(activities.dtypes).get(name) in ("double", "float"):
        return number_text(c)
    return c.cast("string")


def prompt_fields(activities: DataFrame, skip_nulls: bool = False) -> Column:
    """``label: value`` for the nine prompt fields, concatenated without separators.

    NULL when any field is NULL, unless ``skip_nulls`` leaves those fields out.
    """
    parts = []
    for name in PROMPT_FIELDS:
        piece = F.concat(F.lit(f"{name}: "), _field_text(activities, name))
        parts.append(F.coalesce(piece, F.lit("")) if skip_nulls else piece)
    return F.concat(*parts)


def build_prompt(activities: DataFrame, skip_nulls: bool = False) -> DataFrame:
    return activities.select("id", prompt_fields(activities, skip_nulls).alias("prompt_fields"))


def _infer(model: Model, carry: tuple[str, ...] = ()) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = pd.Series([None] * len(batch), dtype=object)
            error = pd.Series([None] * len(batch), dtype=object)
            for i, prompt in enumerate(batch["prompt"]):
                if pd.isna(prompt):
                    continue
                try:  # one call per activity: a failed call marks its own row only
                    answer = pd.Series(model(pd.Series([INSTRUCTIONS + prompt]))).iloc[0]
                except Exception as exc:
                    error.iloc[i] = f"{type(exc).__name__}: {exc}"
                    continue
                if pd.isna(answer) or not str(answer).strip():
                    error.iloc[i] = "empty answer"
                else:
                    text.iloc[i] = answer
            out = {"id": batch["id"], **{c: batch[c] for c in carry}}
            yield pd.DataFrame({**out, "athlete_intelligence": text, "error": error})

    return run


def summarize(activities: DataFrame, model: Model, carry: tuple[str, ...] = ()) -> DataFrame:
    """``(id, *carry, athlete_intelligence, error)`` for every activity.

    Rows with an incomplete prompt get NULL and no model call. ``carry``
    names extra key columns passed through unchanged.
    """
    ship_package(activities.sparkSession)
    prompts = activities.select("id", *carry, prompt_fields(activities).alias("prompt"))
    types = dict(prompts.dtypes)
    schema = ", ".join(["id bigint", *[f"{c} {types[c]}" for c in carry],
                        "athlete_intelligence string", "error string"])
    return prompts.mapInPandas(_infer(model, tuple(carry)), schema)


def rule_based_model(prompts: pd.Series) -> pd.Series:
    """A deterministic stand-in model: a short note from the labelled figures.

    It reads the same prompt a hosted model would get, so it exercises the
    whole inference path without a model server.
    """
    def note(prompt: str) -> str:
        fields = _parse_fields(prompt)
        speed = fields.get("average_speed", 0.0)
        minutes = fields.get("moving_time", 0.0)
        hr = fields.get("average_heart_rate", 0.0)
        pace = f"{1000.0 / speed / 60.0:.1f} min/km" if speed > 0 else "no measurable pace"
        effort = "easy" if hr < 130 else "steady" if hr < 155 else "hard"
        return f"{pace} over {minutes:.0f} moving minutes at an average heart rate of {hr:.0f} bpm ({effort} effort)."

    return prompts.map(note)


def _parse_fields(prompt: str) -> dict[str, float]:
    out: dict[str, float] = {}
    body = prompt[len(INSTRUCTIONS):] if prompt.startswith(INSTRUCTIONS) else prompt
    names = list(PROMPT_FIELDS)
    for i, name in enumerate(names):
        start = body.find(f"{name}: ")
        if start < 0:
            continue
        start += len(name) + 2
        end = len(body)
        for later in names[i + 1:]:
            pos = body.find(f"{later}: ", start)
            if pos >= 0:
                end = pos
                break
        try:
            out[name] = float(body[start:end])
        except ValueError:
            pass
    return out
