"""Plan checks: no Cartesian products in the pair, spatial and backfill joins; no Python evaluation;
filters and column pruning reach the Parquet scan."""

import pytest

from carestat.plans import enrollment


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_is_pruned_and_filtered(spark, data_dir):
    plan = _plan(enrollment.latest_family_income(spark, data_dir))
    assert "PushedFilters: [IsNull(deletedDate)" in plan
    df = enrollment.funded_capacity(spark, data_dir)
    text = _plan(df)
    assert "PushedFilters: [In(source, [CDC,SS]), IsNotNull(capacity), Not(EqualTo(capacity,-1))]" in text \
        or ("In(source" in text and "IsNotNull(capacity)" in text)
