"""Jobs over the copy of the tables with nulls, repeated rows and repeated keys, against reference SQL."""

import os

import duckdb
import pytest

from carestat.plans import census, enrollment, geography, people, supply
from carestat.sources.tables import SCHEMAS
from tests.compare import assert_same_rows
from tests.conftest import DATA_ROOT

ODD = os.path.join(DATA_ROOT, "odd")

CASES = [
    (enrollment.enrollment_snapshot_backfill, enrollment.ENROLLMENT_SNAPSHOT_BACKFILL_SQL),
    (enrollment.snapshot_as_of, enrollment.SNAPSHOT_AS_OF_SQL),
    (enrollment.site_daily_census, enrollment.SITE_DAILY_CENSUS_SQL),
    (enrollment.funding_validation, enrollment.FUNDING_VALIDATION_SQL),
    (enrollment.funding_source_transitions, enrollment.FUNDING_SOURCE_TRANSITIONS_SQL),
    (census.demand_report, census.DEMAND_REPORT_SQL),
    (census.census_variables, census.CENSUS_VARIABLES_SQL),
    (people.identity_codes, people.IDENTITY_CODES_SQL),
    (people.exact_duplicate_flag, people.EXACT_DUPLICATE_FLAG_SQL),
    (geography.geocode_backlog, geography.GEOCODE_BACKLOG_SQL),
    (supply.rank_areas, supply.RANK_AREAS_SQL),
]


@pytest.fixture(scope="module")
def odd_duck():
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        path = os.path.join(ODD, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_duck, job, sql):
    assert_same_rows(job(spark, ODD), odd_duck.execute(sql))


def test_odd_rows_area_assignment_runs_whole(spark):
    people_rows = geography.geocode_people(spark, ODD)
    assert people_rows.count() > 0
    assert people_rows.where("child_id IS NULL").count() == 0
