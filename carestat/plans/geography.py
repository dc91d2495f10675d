"""Geography jobs: area assignment of geocoded children, upload batches, the answer backlog,
per-town and per-district counts, boundary reductions and centroids."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.functions import months
from carestat.operators import spatial
from carestat.operators.snapshots import utc_timestamp
from carestat.plans.enrollment import BACKFILL_END, BACKFILL_START, enrollment_snapshot_backfill
from carestat.sources import keyed
from carestat.sources.delimited import BATCH_FORMAT, write_batches
from carestat.sources.sinks import write_table
from carestat.sources.tables import Tables

MAX_BATCH_ROWS = 10_000
BATCH_COLUMNS = ["child_id", "address", "city", "state", "zip_code"]


def geocode_people(spark: SparkSession, data_dir: str, cell: float = spatial.DEFAULT_CELL) -> DataFrame:
    """Town, senate, house and block-group ids of each active child's geocoded home; no address."""
    t = Tables(spark, data_dir)
    return spatial.assign_areas(
        t.geocode_response, spatial.active_children(t.child_record, t.household), t.area_boundary, cell
    )


def run_geocode_people(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the area assignment; it carries ids only, never an address column."""
    write_table(geocode_people(spark, data_dir), out_path)


def geocode_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active children's home addresses in the geocoder's upload layout."""
    t = Tables(spark, data_dir)
    return spatial.active_children(t.child_record, t.household).select(
        "child_id", F.col("streetAddress").alias("address"), F.col("town").alias("city"), "state",
        F.col("zipCode").alias("zip_code"),
    )


def run_geocode_batches(spark: SparkSession, data_dir: str, out_dir: str,
                        max_rows: int = MAX_BATCH_ROWS) -> DataFrame:
    """Write headerless CSV upload files of at most ``max_rows`` rows, check them and return the rows as written."""
    write_batches(geocode_batches(spark, data_dir), out_dir, max_rows)
    return checked_batches(spark, out_dir, max_rows)


def checked_batches(spark: SparkSession, path: str, max_rows: int = MAX_BATCH_ROWS) -> DataFrame:
    """The rows of upload files; an error names every file with too many rows or a row without exactly five fields."""
    schema = ", ".join(f"{c} string" for c in [*BATCH_COLUMNS, "malformed"])
    rows = (
        spark.read.schema(schema).options(**BATCH_FORMAT, columnNameOfCorruptRecord="malformed", multiLine="true").csv(path)
        .withColumn("file", F.input_file_name())
    )
    bad = rows.groupBy("file").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("malformed").isNotNull() | F.col("child_id").isNull()).alias("bad")
    ).where((F.col("n") > max_rows) | (F.col("bad") > 0))
    names = ", ".join(os.path.basename(r["file"]) for r in bad.orderBy("file").collect())
    if names:
        raise ValueError(f"geocoder batch files failed the shape check: {names}")
    return rows.select(*BATCH_COLUMNS)


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active children still lacking a usable geocoder answer, with their attempt counts."""
    t = Tables(spark, data_dir)
    return spatial.geocode_backlog(t.geocode_response, spatial.active_children(t.child_record, t.household))


def run_geocode_answers(spark: SparkSession, data_dir: str, store_path: str, answered_at: str | dt.datetime) -> None:
    """Merge a folder's geocoder answers into the stored answers at ``store_path``, one row per child.

    ``answered_at`` (UTC) is when these answers came; the newest answer of a child stays,
    and of several in one batch a usable one. Running it again changes nothing.
    """
    answers = Tables(spark, data_dir).geocode_response.withColumns(
        {"answered_at": utc_timestamp(answered_at), "usable": F.coalesce(spatial.usable_answer(), F.lit(False))})
    keyed.upsert(answers, store_path, ["child_id"], ["answered_at", "usable"])


def _children_by_area(snapshot: DataFrame, people: DataFrame, levels: list[str], *attributes: str) -> DataFrame:
    """``children`` per month, ``level`` and ``area``, and per value of the snapshot's ``attributes``.

    Children without an area of a level count under null. The months of a child are kept
    as bits until they are counted, so a task holds and joins children, not all their months.
    """
    month = F.col("reporting_period")
    kids = snapshot.groupBy(F.col("source_child_id").alias("child_id"), months.block(month).alias("block"), *attributes).agg(
        F.bit_or(months.bit(month)).alias("months")
    ).withColumn("level", F.explode(F.array(*[F.lit(level) for level in levels])))
    homes = people.select("child_id", F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), F.col(f"{level}_geo_id").alias("area")) for level in levels
    ])).alias("home")).select("child_id", "home.*").where("area is not null").distinct()
    return kids.join(homes, ["child_id", "level"], "left").select(
        F.explode(months.dates(F.col("block"), F.col("months"))).alias("reporting_period"), "level", "area", *attributes
    ).groupBy("reporting_period", "level", "area", *attributes).agg(F.count(F.lit(1)).alias("children"))


def children_per_town_month(spark: SparkSession, data_dir: str, start: str = BACKFILL_START,
                            end: str = BACKFILL_END) -> DataFrame:
    """Funded children per month and town of residence."""
    snap = enrollment_snapshot_backfill(spark, data_dir, start, end)
    return _children_by_area(snap, geocode_people(spark, data_dir), ["town"]).select(
        "reporting_period", F.col("area").alias("town_geo_id"), "children")


def children_per_district(spark: SparkSession, data_dir: str, start: str = BACKFILL_START,
                          end: str = BACKFILL_END) -> DataFrame:
    """Funded children per month by state senate and house district of residence."""
    snap = enrollment_snapshot_backfill(spark, data_dir, start, end)
    return _children_by_area(snap, geocode_people(spark, data_dir), ["senate", "house"]).select(
        "reporting_period", "level", F.col("area").alias("district_geo_id"), "children")


def approx_children_by_town_month(spark: SparkSession, data_dir: str, start: str = BACKFILL_START,
                                  end: str = BACKFILL_END, lg_k: int = 12) -> DataFrame:
    """Approximate distinct funded children per month and town from mergeable HLL sketches.

    Sketches (``hll_sketch_agg``) are small, fixed-size and can be unioned, so the
    same per-group sketches serve any roll-up without rescanning children.
    """
    snap = enrollment_snapshot_backfill(spark, data_dir, start, end)
    people = geocode_people(spark, data_dir)
    kids = snap.select("reporting_period", F.col("source_child_id").alias("child_id"))
    areas = people.where(F.col("town_geo_id").isNotNull()).select("child_id", "town_geo_id").distinct()
    return kids.join(areas, "child_id", "left").groupBy("reporting_period", "town_geo_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("child_id", lg_k)).alias("children_approx")
    )


def largest_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each boundary reduced to its largest part by planar area."""
    return spatial.largest_polygon(Tables(spark, data_dir).area_boundary)


def projected_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroid of every area, computed in the state's conformal conic projection."""
    return spatial.projected_centroid(Tables(spark, data_dir).area_boundary)


_ACTIVE = """(SELECT c.id AS child_id, h.streetAddress, h.town, h.state, h.zipCode FROM child_record c
  LEFT JOIN household h ON h.id = c.familyId WHERE c.deletedDate IS NULL AND h.deletedDate IS NULL)"""
# Reference SQL (DuckDB dialect).
GEOCODE_BATCHES_SQL = f"""
SELECT child_id, streetAddress AS address, town AS city, state, zipCode AS zip_code FROM {_ACTIVE}
"""
GEOCODE_BACKLOG_SQL = f"""
WITH r AS (SELECT child_id, count(*) AS attempts,
    bool_or(range_match_indicator IN ('Match', 'Tie') AND len(string_split(match_location, ',')) = 2
            AND TRY_CAST(trim(string_split(match_location, ',')[1]) AS DOUBLE) IS NOT NULL
            AND TRY_CAST(trim(string_split(match_location, ',')[2]) AS DOUBLE) IS NOT NULL) AS usable
  FROM geocode_response GROUP BY child_id)
SELECT a.child_id, coalesce(r.attempts, 0) AS attempts FROM {_ACTIVE} a LEFT JOIN r USING (child_id)
WHERE NOT coalesce(r.usable, false)
"""


def enrollment_by_town_age_month(spark: SparkSession, data_dir: str, start: str = BACKFILL_START,
                                 end: str = BACKFILL_END) -> DataFrame:
    """Funded children per month, town of residence and funding-space age group.

    The database counterpart of the published monthly report's fact table: the
    snapshot supplies month, child and age group, the geocoded homes the town
    (null when unknown); a child with several towns counts in each.
    """
    snap = enrollment_snapshot_backfill(spark, data_dir, start, end).withColumnRenamed("funding_space_age_group", "age_group")
    return _children_by_area(snap, geocode_people(spark, data_dir), ["town"], "age_group").select(
        "reporting_period", F.col("area").alias("town_geo_id"), "age_group", "children")
