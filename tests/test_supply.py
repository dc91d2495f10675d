"""Supply-gap operators against reference SQL, worked examples and laws."""

import pytest
from pyspark.sql import functions as F

from carestat.operators import supply as ops
from carestat.plans import supply as plan
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job,sql", [(plan.impute_mean, plan.IMPUTE_MEAN_SQL),
                                     (plan.capacity_above_expectation, plan.CAPACITY_ABOVE_EXPECTATION_SQL),
                                     (plan.rank_areas, plan.RANK_AREAS_SQL)],
                         ids=["impute_mean", "capacity_above_expectation", "rank_areas"])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_same_rows(job(spark, data_dir), duck.execute(sql))


def test_cae_worked_example_and_zero_sum(spark):
    df = spark.createDataFrame([("a", 10, 10), ("b", 30, 10)], "k string, demand long, supply long")
    got = {r.k: (r.expected, round(r.cae, 2)) for r in ops.capacity_above_expectation(df, "demand", "supply").collect()}
    assert got == {"a": (5.0, 100.0), "b": (15.0, -33.33)}
    total = ops.capacity_above_expectation(df, "demand", "supply").agg(F.sum("delta")).first()[0]
    assert abs(total) < 1e-9


def test_cae_null_when_expected_is_zero(spark):
    df = spark.createDataFrame([("a", 0, 3), ("b", 0, 1)], "k string, demand long, supply long")
    assert {r.cae for r in ops.capacity_above_expectation(df, "demand", "supply").collect()} == {None}


def test_impute_gaussian_flags_and_floor(spark):
    rows = [(i, d, s) for i, (d, s) in enumerate([(0, 12), (5, 30), (None, 7), (40, 50), (5, None)])]
    df = spark.createDataFrame(rows, "k long, demand long, supply long")
    out = {r.k: r for r in ops.impute_gaussian(df, "demand", "supply", key="k", seed=3, out="d2", flag="f").collect()}
    assert [out[i].f for i in range(5)] == [1, 1, 1, 0, 1]
    assert out[3].d2 == 40
    assert all(out[i].d2 >= 5 and isinstance(out[i].d2, int) for i in (0, 1, 2, 4))
    again = {r.k: r.d2 for r in ops.impute_gaussian(df.repartition(3), "demand", "supply", key="k", seed=3,
                                                     out="d2", flag="f").collect()}
    assert again == {k: r.d2 for k, r in out.items()}


def test_rank_areas_best_and_ties(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, -1.0), (4, None)], "k int, cae double")
    worst = [(r.rank, r.k) for r in ops.rank_areas(df, "cae", "k", n=3).collect()]
    best = [(r.rank, r.k) for r in ops.rank_areas(df, "cae", "k", n=2, worst=False).collect()]
    assert worst == [(1, 3), (2, 1), (3, 2)] and best == [(1, 1), (2, 2)]


def test_clean_report_and_group_cae(spark):
    # Made-up report rows as text: a totals row with quoted thousands, placeholder demand, blank supply.
    rows = [("Andover", "10", "10", "30", "4"), ("Total", "1,468", "64", "2,000", "9"),
            ("Bolton", "30", "10", "5", None), ("Canton", "5", "", "12", "7")]
    cols = ["city", "demand_infant", "supply_infant", "demand_pre", "supply_pre"]
    report = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    typed = ops.clean_supply_report(report, "city", cols[1:])
    assert typed.count() == 3
    out = {r.city: r for r in ops.unmet_need_by_group(
        typed, "city", [("infant", "demand_infant", "supply_infant"), ("pre", "demand_pre", "supply_pre")]).collect()}
    assert out["Canton"].supply_infant == 10 and out["Canton"].is_imputed_infant == 1
    assert out["Bolton"].is_imputed_pre == 1 and out["Bolton"].supply_pre == 5
    assert abs(sum(r.infant_delta for r in out.values())) < 1e-9
