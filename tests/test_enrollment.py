"""Enrollment snapshot jobs against reference SQL run by DuckDB over the same tables."""

import pytest
from carestat.plans import enrollment as plan
from tests.compare import assert_same_rows

CASES = [
    (plan.enrollment_snapshot, plan.ENROLLMENT_SNAPSHOT_SQL),
    (plan.enrollment_snapshot_backfill, plan.ENROLLMENT_SNAPSHOT_BACKFILL_SQL),
    (plan.snapshot_as_of, plan.SNAPSHOT_AS_OF_SQL),
    (plan.snapshot_audit, plan.SNAPSHOT_AUDIT_SQL),
    (plan.latest_family_income, plan.LATEST_FAMILY_INCOME_SQL),
    (plan.funded_capacity, plan.FUNDED_CAPACITY_SQL),
    (plan.capacity_utilization, plan.CAPACITY_UTILIZATION_SQL),
    (plan.monthly_enrollment_counts, plan.MONTHLY_ENROLLMENT_COUNTS_SQL),
    (plan.site_daily_census, plan.SITE_DAILY_CENSUS_SQL),
    (plan.late_loaded_enrollments, plan.LATE_LOADED_ENROLLMENTS_SQL),
    (plan.enrollment_churn, plan.ENROLLMENT_CHURN_SQL),
    (plan.funding_validation, plan.FUNDING_VALIDATION_SQL),
    (plan.funding_source_transitions, plan.FUNDING_SOURCE_TRANSITIONS_SQL),
    (plan.income_thresholds, plan.INCOME_THRESHOLDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_same_rows(job(spark, data_dir), duck.execute(sql))


def test_approx_income_quantiles_rank_error(spark, data_dir, duck):
    rows = duck.execute(plan.LATEST_FAMILY_INCOME_SQL).fetchall()
    groups = {}
    for r in rows:
        if r[2] is not None:
            groups.setdefault(r[3], []).append(r[2])
    got = {r.number_of_people: r for r in plan.approx_income_quantiles(spark, data_dir).collect()}
    assert set(got) == set(groups)
    import math
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[k].families == n
        for q, v in ((0.25, got[k].q25), (0.5, got[k].q50), (0.75, got[k].q75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rk - target) <= max(0.01 * n, 0) + 1e-9 for rk in ranks)


def test_income_eligibility_by_month(spark, data_dir, duck):
    assert_same_rows(plan.income_eligibility_by_month(spark, data_dir), duck.execute(plan.INCOME_ELIGIBILITY_BY_MONTH_SQL))
