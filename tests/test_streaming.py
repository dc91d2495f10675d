"""Streaming jobs: results equal the batch queries, survive a restart and ignore repeated batches."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pyarrow.compute as pc

from carestat.plans import enrollment as batch_enrollment
from carestat.plans import geography
from carestat.sources.tables import Tables
from carestat.streaming import jobs
from tests.compare import assert_same_rows
from tests.conftest import SF_TINY


def _split_by_load_month(table_path, out_dir, column="createdDate"):
    """Write the table as one file per load month, in load order."""
    t = pq.read_table(table_path)
    months = pc.strftime(t[column], format="%Y-%m")
    files = []
    for i, m in enumerate(sorted(set(months.to_pylist()))):
        part = t.filter(pc.equal(months, m))
        path = os.path.join(out_dir, f"part-{i:04d}.parquet")
        pq.write_table(part, path)
        files.append(path)
    return files


def test_site_counts_survive_restart(spark, tmp_path):
    src = tmp_path / "arrivals"
    staging = tmp_path / "staging"
    src.mkdir()
    staging.mkdir()
    files = _split_by_load_month(os.path.join(SF_TINY, "enrollment.parquet"), str(staging))
    half = len(files) // 2
    for f in files[:half]:
        os.link(f, src / os.path.basename(f))
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    jobs.start_site_counts(spark, str(src), store, ckpt, files_per_batch=3)
    for f in files[half:]:
        os.link(f, src / os.path.basename(f))
    # Restart from the same checkpoint: only the new files are read.
    jobs.start_site_counts(spark, str(src), store, ckpt, files_per_batch=3)
    got = jobs.site_counts_result(spark, store)
    e = Tables(spark, SF_TINY).enrollment.where("deletedDate IS NULL")
    want = e.groupBy("siteId").agg({"*": "count"}).toPandas()
    want_rows = {r["siteId"]: r["count(1)"] for _, r in want.iterrows()}
    got_rows = {r.site_id: r.spells for r in got.collect()}
    assert got_rows == want_rows
    from pyspark.sql import functions as F
    expected = e.groupBy(F.col("siteId").alias("site_id")).agg(
        F.count(F.lit(1)).alias("spells"), F.count_if(F.col("exit").isNull()).alias("open_spells"),
        F.count_distinct("childId").alias("children"))
    assert_same_rows(got, expected.toPandas())


def test_snapshot_refresh_equals_batch_snapshot(spark, tmp_path):
    src = tmp_path / "arrivals"
    src.mkdir()
    _split_by_load_month(os.path.join(SF_TINY, "enrollment.parquet"), str(src))
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    jobs.start_snapshot_refresh(spark, SF_TINY, str(src), store, ckpt, "2021-03-01", files_per_batch=4)
    got = jobs.snapshot_refresh_result(spark, store)
    want = batch_enrollment.enrollment_snapshot(spark, SF_TINY).select(*jobs.SNAPSHOT_STREAM_COLUMNS)
    assert_same_rows(got, want.toPandas())


def test_snapshot_refresh_drops_rows_that_a_revision_removes(spark, tmp_path):
    src = tmp_path / "arrivals"
    src.mkdir()
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    want = batch_enrollment.enrollment_snapshot(spark, SF_TINY).select(*jobs.SNAPSHOT_STREAM_COLUMNS).toPandas()
    deleted, exited = sorted(set(want["enrollment_id"]))[:2]
    t = pq.read_table(os.path.join(SF_TINY, "enrollment.parquet"))
    pq.write_table(t, src / "a.parquet")
    jobs.start_snapshot_refresh(spark, SF_TINY, str(src), store, ckpt, "2021-03-01")
    assert_same_rows(jobs.snapshot_refresh_result(spark, store), want)

    # Made-up revisions: one spell is deleted, another had ended before the month.
    rows = t.filter(pc.is_in(t["id"], pa.array([deleted, exited]))).to_pylist()
    for row in rows:
        row.update({"deletedDate": row["createdDate"]} if row["id"] == deleted else {"exit": dt.date(2021, 1, 31)})
    pq.write_table(pa.Table.from_pylist(rows, t.schema), src / "b.parquet")
    jobs.start_snapshot_refresh(spark, SF_TINY, str(src), store, ckpt, "2021-03-01")
    assert_same_rows(jobs.snapshot_refresh_result(spark, store), want[~want["enrollment_id"].isin([deleted, exited])])


def test_geocode_assignment_ignores_repeated_batches(spark, tmp_path):
    src = tmp_path / "answers"
    src.mkdir()
    t = pq.read_table(os.path.join(SF_TINY, "geocode_response.parquet"))
    n = t.num_rows
    pq.write_table(t.slice(0, n // 2), src / "a.parquet")
    pq.write_table(t.slice(n // 2), src / "b.parquet")
    pq.write_table(t.slice(0, n // 2), src / "c-repeat.parquet")
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    jobs.start_geocode_assignment(spark, SF_TINY, str(src), store, ckpt, files_per_batch=1)
    got = jobs.geocode_assignment_result(spark, store)
    want = geography.geocode_people(spark, SF_TINY)
    assert_same_rows(got, want.toPandas())


def test_files_that_have_arrived_share_a_batch(spark, tmp_path):
    src = tmp_path / "arrivals"
    src.mkdir()
    assert len(_split_by_load_month(os.path.join(SF_TINY, "enrollment.parquet"), str(src))) > 5
    jobs.start_site_counts(spark, str(src), str(tmp_path / "store"), str(tmp_path / "ckpt"))
    assert {f for f in os.listdir(tmp_path / "ckpt" / "commits") if f.isdigit()} == {"0"}
