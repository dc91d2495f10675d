"""Census jobs against reference SQL, plus the worked examples of the estimates."""

import pytest
from pyspark.sql import functions as F

from carestat.operators import estimates as est
from carestat.plans import census as plan
from tests.compare import assert_same_rows

CASES = [
    (plan.demand_report, plan.DEMAND_REPORT_SQL),
    (plan.alternative_demand_estimates, plan.ALTERNATIVE_DEMAND_ESTIMATES_SQL),
    (plan.demand_by_block_group, plan.DEMAND_BY_BLOCK_GROUP_SQL),
    (plan.census_variables, plan.CENSUS_VARIABLES_SQL),
    (plan.weighted_threshold_ratio, plan.WEIGHTED_THRESHOLD_RATIO_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_same_rows(job(spark, data_dir), duck.execute(sql))


def _long(spark, rows):
    return spark.createDataFrame(rows, "geo_id string, geo_name string, code string, label string, value double")


def test_working_parent_demand_worked_examples(spark):
    # ceil(14 * 98/142) = 10 and ceil(63 * 411/585) = 45
    rows = []
    for geo, poor6, parts, total in (("a", 14, (50, 30, 18), 142), ("b", 63, (300, 100, 11), 585)):
        rows += [(geo, "A town, X", c, "l", float(poor6 if i == 0 else 0)) for i, c in enumerate(est.UNDER_2X_POVERTY_UNDER_6)]
        rows += [(geo, "A town, X", c, "l", float(v)) for c, v in zip(est.PARENTS_WORKING, parts)]
        rows.append((geo, "A town, X", est.PARENTS_WORK_TOTAL, "l", float(total)))
    got = {r.geo_id: r.demand for r in est.working_parent_demand(_long(spark, rows)).collect()}
    assert got == {"a": 10, "b": 45}


def test_eligible_population_worked_example(spark):
    # 95 below the cutoff and 127 in the cutoff bucket give 95, 150.88, 222.
    rows = [("g", "T town, C", "X17024_015E", "E!!T:!!Under 6 years:!!Under .50", 95.0),
            ("g", "T town, C", "X17024_024E", "E!!T:!!Under 6 years:!!3.00 to 3.99", 127.0),
            ("g", "T town, C", "X17024_025E", "E!!T:!!Under 6 years:!!4.00 to 4.99", 1000.0)]
    r = est.eligible_population(_long(spark, rows)).first()
    assert (r.eligible_min, round(r.eligible_mid, 2), r.eligible_max) == (95.0, 150.88, 222.0)


def test_wide_table_drops_all_null_columns(spark, data_dir, duck):
    wide = plan.census_wide_table(spark, data_dir)
    assert "X19119_009E" not in wide.columns
    assert wide.columns[:3] == ["geo_id", "geo_name", "X01003_001E"]
    n_geo = duck.execute("SELECT count(DISTINCT geo_id) FROM census_values").fetchone()[0]
    assert wide.count() == n_geo
    # every cell equals the cleaned long value
    v = duck.execute(
        "SELECT geo_id, max(CASE WHEN value >= 0 THEN value END) FROM census_values WHERE code = 'X23008_001E' GROUP BY 1"
    ).fetchall()
    got = {r.geo_id: r.X23008_001E for r in wide.select("geo_id", "X23008_001E").collect()}
    assert got == dict(v)


def test_negative_sentinels_become_null(spark):
    df = est.clean_values(_long(spark, [("g", "n", "c", "l", -666666666.0), ("g", "n", "c", "l", -666666666.0)]))
    assert df.count() == 1 and df.where(F.col("value").isNull()).count() == 1
