"""Token and request-window jobs against their reference SQL on the shared tables."""

from __future__ import annotations

import os

import pytest

from pacepark.plans import landing, pipelines
from tests.conftest import duck, rows_of_duck, rows_of_spark

CASES = {
    "expired_tokens": (landing.expired_tokens, landing.EXPIRED_TOKENS_SQL),
    "masked_tokens": (landing.masked_tokens, landing.MASKED_TOKENS_SQL),
    "token_check": (landing.token_check, landing.TOKEN_CHECK_SQL),
    "backfill_windows": (landing.backfill_windows, landing.BACKFILL_WINDOWS_SQL),
    "incremental_window": (landing.incremental_window, landing.INCREMENTAL_WINDOW_SQL),
    "refetch_plan": (landing.refetch_plan, landing.REFETCH_PLAN_SQL),
    "token_refresh_apply": (pipelines.token_refresh_apply_job, pipelines.TOKEN_REFRESH_APPLY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"{tables} missing")
    job, sql = CASES[name]
    assert rows_of_spark(job(spark, tables)) == rows_of_duck(duck(tables), sql)
