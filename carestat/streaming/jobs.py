"""Streaming jobs over arriving enrollment rows and geocoder answer batches.

Each job reads its arriving table with ``readStream`` (declared schema, Parquet
files in arrival order), keeps its progress in a checkpoint folder, and writes
through an idempotent ``foreachBatch`` upsert (see :mod:`carestat.sources.keyed`),
so a restart from the checkpoint neither loses nor double-counts rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.operators import snapshots as snap
from carestat.operators import spatial
from carestat.session import require_checkpoint_dir
from carestat.sources import keyed
from carestat.sources.tables import SCHEMAS, Tables
from carestat.storage import stored

SNAPSHOT_STREAM = ("funding_id long, enrollment_id long, source_child_id string, site_id long, funding_source string, "
                   "reporting_period date, enrollment_entry date, enrollment_exit date")
SNAPSHOT_STREAM_COLUMNS = [c.split()[0] for c in SNAPSHOT_STREAM.split(", ")]
SITE_COUNTS = "site_id long, child_id string, spells long, open_spells long"
#: Arrived files that one batch takes. Every batch costs a pass over the stored and static tables, so many small ones would repeat it.
BATCH_BYTES = 1 << 30
AREA_COLUMNS = ["child_id", "town_geo_id", "senate_geo_id", "house_geo_id", "block_group_geo_id"]


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one streaming run under the session's shared checkpoint folder (a URI)."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex[:12]}"


def read_arrivals(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None,
                  table_file: bool = False) -> DataFrame:
    """Stream the Parquet files of ``table`` under the folder ``source``.

    With ``table_file`` the folder holds ``<table>.parquet``, a file or a folder of part
    files, next to other tables and only that is read; otherwise every file in the
    folder is an arriving part. A batch takes ``files_per_batch`` files, or up to
    ``BATCH_BYTES`` of those that have arrived.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(SCHEMAS[table]).option(*limit)
    return reader.parquet(f"{source}/{table}.parquet*" if table_file else source)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# --- per-site enrollment counts -------------------------------------------------


def site_counts_stream(enrollment_stream: DataFrame) -> DataFrame:
    """Running per-(site, child) spell counts of non-deleted rows.

    State is keyed by (site, child), so a very large site spreads over many state
    partitions; late back-loaded rows simply update their key.
    """
    live = enrollment_stream.where(F.col("deletedDate").isNull())
    return live.groupBy(F.col("siteId").alias("site_id"), F.col("childId").alias("child_id")).agg(
        F.count(F.lit(1)).alias("spells"), F.count_if(F.col("exit").isNull()).alias("open_spells")
    )


def start_site_counts(spark: SparkSession, source: str, store_path: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True, table_file: bool = False):
    """Start the per-site count stream; updated (site, child) rows are upserted into ``store_path``."""
    counts = site_counts_stream(read_arrivals(spark, source, "enrollment", files_per_batch, table_file))
    builder = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: keyed.upsert(batch.withColumn("batch", F.lit(batch_id)), store_path, ["site_id", "child_id"], ["batch"]))
    return _run(builder, checkpoint, available_now)


def site_counts_result(spark: SparkSession, store_path: str) -> DataFrame:
    """Current per-site spells, open spells and distinct children from the upsert store."""
    per_child = keyed.read_keyed(spark, store_path, SITE_COUNTS)
    return per_child.groupBy("site_id").agg(
        F.sum("spells").alias("spells"), F.sum("open_spells").alias("open_spells"),
        F.count(F.lit(1)).alias("children"),
    )


def streaming_site_enrollment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-site count stream over the enrollment table and return its final counts."""
    run = run_folder(spark, "site-counts")
    out, ckpt = f"{run}/store", f"{run}/checkpoint"
    start_site_counts(spark, data_dir, out, ckpt, table_file=True)
    return site_counts_result(spark, out)


# --- current-month snapshot refresh ---------------------------------------------


class KeyedTables(Tables):
    """The tables of a folder, those that grow with the program copied by the key that enrollments lead to."""

    KEYS = {"funding": "enrollmentId", "child_record": "id", "household": "id", "income_determination": "familyId"}

    def __init__(self, spark: SparkSession, data_dir: str, folder: str):
        super().__init__(spark, data_dir)
        self.folder = folder
        for name, key in self.KEYS.items():
            keyed.write_keyed(getattr(self, name), f"{folder}/{name}", [key])

    def _part(self, name: str, keys: DataFrame, column: str) -> DataFrame:
        wanted = keys.select(F.col(column).alias(self.KEYS[name]))
        return keyed.read_for(f"{self.folder}/{name}", SCHEMAS[name], wanted, [self.KEYS[name]])

    def beside(self, enrollment: DataFrame) -> Tables:
        """The tables with, of the copied ones, only the parts that the enrollments' keys lead to."""
        near = Tables(self.spark, self.data_dir)
        near.funding = self._part("funding", enrollment, "id")
        near.child_record = self._part("child_record", enrollment, "childId")
        children = near.child_record.join(enrollment.select(F.col("childId").alias("id")), "id", "left_semi")
        for name in ("household", "income_determination"):
            setattr(near, name, self._part(name, children, "familyId"))
        return near


def start_snapshot_refresh(spark: SparkSession, data_dir: str, source: str, store_path: str, checkpoint: str,
                           month: str, files_per_batch: int | None = None, available_now: bool = True,
                           table_file: bool = False):
    """Stream enrollment rows against the static tables and upsert the month's snapshot rows by funding.

    Each micro-batch is joined to the static tables, so rows back-loaded for the month
    are placed as soon as they arrive. The large ones are copied by key when the stream
    starts, and a batch reads only the parts that hold its keys. An enrollment may arrive again when it is revised: every
    funding of an arriving enrollment gets a row, without an enrollment where the month
    does not count it, so that deleted and exited spells leave the snapshot. Of versions
    in one batch, a deleted one counts before others and one with the latest exit before
    open ones.
    """
    tables = KeyedTables(spark, data_dir, run_folder(spark, "static"))
    arrivals = read_arrivals(spark, source, "enrollment", files_per_batch, table_file)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        newest = F.max_by(F.struct("*"), F.struct(F.col("deletedDate").isNotNull(), "exit")).alias("row")
        arrived = stored(batch.groupBy("id").agg(newest).select("row.*"))
        t = tables.beside(arrived)
        rows = snap.snapshot(t, month, month, enrollment=snap.not_deleted(arrived)).select(*SNAPSHOT_STREAM_COLUMNS)
        touched = t.funding.join(arrived.select(F.col("id").alias("enrollmentId")), "enrollmentId", "left_semi").select(
            F.col("id").alias("funding_id"))
        current = touched.join(rows, "funding_id", "left").withColumn("batch", F.lit(batch_id))
        keyed.upsert(current, store_path, ["funding_id"], ["batch"])

    return _run(arrivals.writeStream.foreachBatch(upsert), checkpoint, available_now)


def snapshot_refresh_result(spark: SparkSession, store_path: str) -> DataFrame:
    """The month's current snapshot rows from the upsert store, without those that a revision removed."""
    return keyed.read_keyed(spark, store_path, SNAPSHOT_STREAM).where(F.col("enrollment_id").isNotNull())


def streaming_snapshot_refresh(spark: SparkSession, data_dir: str, month: str = "2021-03-01") -> DataFrame:
    """Run the snapshot refresh over the enrollment table; return the current rows by funding."""
    run = run_folder(spark, "snapshot-refresh")
    out, ckpt = f"{run}/store", f"{run}/checkpoint"
    start_snapshot_refresh(spark, data_dir, data_dir, out, ckpt, month, table_file=True)
    return snapshot_refresh_result(spark, out)


# --- geocode answer batches -------------------------------------------------------


def start_geocode_assignment(spark: SparkSession, data_dir: str, source: str, store_path: str, checkpoint: str,
                             files_per_batch: int | None = None, available_now: bool = True, cell: float = spatial.DEFAULT_CELL,
                             table_file: bool = False):
    """Assign areas to each arriving batch of geocoder answers.

    A child's area rows depend only on its own answers, so each batch's rows are
    final on arrival; the store keeps each distinct row once, so a repeated batch
    changes nothing.
    """
    t = Tables(spark, data_dir)
    children = spatial.active_children(t.child_record, t.household)
    areas = t.area_boundary
    cells = stored(spatial.area_cells(areas, cell))  # once for all batches
    arrivals = read_arrivals(spark, source, "geocode_response", files_per_batch, table_file)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed.upsert(spatial.assign_areas(batch, children, areas, cell, cells), store_path, AREA_COLUMNS, [])

    return _run(arrivals.writeStream.foreachBatch(upsert), checkpoint, available_now)


def geocode_assignment_result(spark: SparkSession, store_path: str) -> DataFrame:
    """The distinct area rows of all answers so far."""
    return keyed.read_keyed(spark, store_path, ", ".join(f"{c} string" for c in AREA_COLUMNS))


def streaming_geocode_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the answer stream over the stored answers; return the distinct area rows."""
    run = run_folder(spark, "geocode-assignment")
    out, ckpt = f"{run}/store", f"{run}/checkpoint"
    start_geocode_assignment(spark, data_dir, data_dir, out, ckpt, table_file=True)
    return geocode_assignment_result(spark, out)
