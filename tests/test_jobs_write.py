"""The writing jobs: partition replacement, quarantine side outputs, size-limited upload files."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from carestat.plans import census, enrollment, geography, sites
from tests.compare import assert_same_rows
from tests.conftest import SF_TINY


def test_backfill_rerun_keeps_one_copy_per_month(spark, tmp_path):
    out = str(tmp_path / "snapshot")
    enrollment.run_snapshot_backfill(spark, SF_TINY, out, "2020-07-01", "2020-09-01")
    enrollment.run_snapshot_backfill(spark, SF_TINY, out, "2020-09-01", "2020-10-01")
    enrollment.run_snapshot_backfill(spark, SF_TINY, out, "2020-09-01", "2020-10-01")
    got = spark.read.parquet(out)
    want = enrollment.enrollment_snapshot_backfill(spark, SF_TINY, "2020-07-01", "2020-10-01")
    assert got.count() == want.count()
    assert got.groupBy("funding_id", "reporting_period").count().where("count > 1").count() == 0


def test_funding_validation_writes_quarantine_and_counts(spark, tmp_path):
    q, c = str(tmp_path / "quarantine"), str(tmp_path / "counts")
    checked = enrollment.run_funding_validation(spark, SF_TINY, q, c)
    bad = checked.where(~F.col("ok"))
    assert spark.read.parquet(q).count() == bad.count() > 0
    counts = {r.issue: r["count"] for r in spark.read.parquet(c).collect()}
    assert counts == {r.issue: r["count"] for r in bad.groupBy("issue").count().collect()}


def test_geocode_batches_respect_the_row_limit(spark, tmp_path):
    out = str(tmp_path / "batches")
    written = geography.run_geocode_batches(spark, SF_TINY, out, max_rows=100)
    files = glob.glob(os.path.join(out, "*.csv"))
    assert len(files) > 1
    for f in files:
        with open(f) as fh:
            assert fh.readable()
    per_file = spark.read.csv(out).groupBy(F.input_file_name()).count().collect()
    assert all(r["count"] <= 100 for r in per_file)
    assert_same_rows(written, geography.geocode_batches(spark, SF_TINY).toPandas())


def test_upload_files_of_another_shape_are_rejected(spark, tmp_path):
    # Made-up addresses with quotes, line breaks and commas, which are no fault.
    good = '1,"2 ""Old"" Rd, Apt\n3",Alba,CT,06000\n2,,,,\n'
    files = {"good": good, "short": good + "3,1 Elm,Alba\n", "long": good + "3,1 Elm,Alba,CT,06000,x\n", "many": good * 3}
    for name, text in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / f"{name}.csv").write_text(text)
        if name == "good":
            rows = [tuple(r) for r in geography.checked_batches(spark, str(tmp_path / name), max_rows=5).collect()]
            assert rows == [("1", '2 "Old" Rd, Apt\n3', "Alba", "CT", "06000"), ("2", None, None, None, None)]
        else:
            with pytest.raises(ValueError, match=f"{name}.csv"):
                geography.checked_batches(spark, str(tmp_path / name), max_rows=5)


def test_geometry_tables_are_written_per_level(spark, tmp_path):
    out = str(tmp_path / "layers")
    for _ in range(2):
        sites.run_boundary_layer_tables(spark, SF_TINY, out)
    back, made = spark.read.parquet(out), sites.boundary_layer_tables(spark, SF_TINY)
    assert back.count() == made.count() > 0
    key = ["level", "geo_id", "geometry_wkt", "srid"]
    assert back.select(*key).exceptAll(made.select(*key)).count() == 0
    assert back.where("geometry_wkt LIKE 'POLYGON ((%' AND srid = 4269").count() == back.count()


def test_demand_report_keeps_padded_codes(spark, tmp_path):
    out = str(tmp_path / "demand")
    census.run_demand_report(spark, SF_TINY, out)
    back = spark.read.option("header", "true").csv(out)
    assert all(len(r.town_code) == 5 and len(r.county_code) == 3 for r in back.collect())
