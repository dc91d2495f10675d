"""Site, roster and legislator jobs over the spreadsheet and stored-answer tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.functions import text
from carestat.operators import legislators as leg
from carestat.operators import sites as ops
from carestat.operators import spatial
from carestat.plans.enrollment import INCOME_LIMIT_COLUMNS
from carestat.sources import sheets
from carestat.sources.sinks import write_table
from carestat.sources.tables import Tables, sheet_rows
from carestat.storage import stored


def _located_sites(t: Tables, answers: DataFrame, sheet: DataFrame | None = None) -> DataFrame:
    """Rows of the site sheet with standard facility codes and coordinates."""
    sheet = sheet_rows(t.source_sheet, "site_sheet") if sheet is None else sheet
    sheet = sheet.withColumn("facility_code", text.facility_code(F.col("facility_code"), ops.FACILITY_CORRECTIONS))
    return ops.geocode_with_fallback(sheet, ops.newest_address_answers(answers))


def _sites_with_legislators(t: Tables, sheet: DataFrame | None = None) -> DataFrame:
    return leg.attach_legislators(_located_sites(t, t.lookup_answer, sheet), t.lookup_answer)


def geocode_sites_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates and census town of every site: from its address, else from its town's centre."""
    t = Tables(spark, data_dir)
    return _located_sites(t, t.lookup_answer).select(
        "sheet_row", "site_name", "facility_code", "address_used", "latitude", "longitude", "census_town")


def located_site_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the site sheet that the directory lists, with their coordinates."""
    t = Tables(spark, data_dir)
    return _located_sites(t, t.lookup_answer).where(F.col("site_name").isNotNull())


def attach_legislators(spark: SparkSession, data_dir: str) -> DataFrame:
    """State senator and representative of every site; sites at one point share theirs."""
    return _sites_with_legislators(Tables(spark, data_dir)).select(
        "sheet_row", "site_name", "facility_code", *leg.LEGISLATOR_COLUMNS)


def site_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geocoded directory of named sites with their legislators."""
    return ops.site_directory(_sites_with_legislators(Tables(spark, data_dir)))


def _income_limits(t: Tables) -> DataFrame:
    return sheet_rows(t.source_sheet, "income_limit").groupBy("family_size").agg(
        *[F.min_by(c, "sheet_row").alias(c) for c in INCOME_LIMIT_COLUMNS[1:]])


def student_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student sheet without personal data, with income limits and the site's legislators."""
    t = Tables(spark, data_dir)
    return ops.student_roster(sheet_rows(t.source_sheet, "student_sheet"), _income_limits(t),
                              leg.legislators_by_facility(_sites_with_legislators(t)))


def run_sheet_files(spark: SparkSession, data_dir: str, student_file: str, site_file: str, out_dir: str) -> None:
    """Write ``student_roster`` and ``site_directory`` under ``out_dir`` from exported spreadsheets.

    Income limits and stored lookup answers come from the tables of ``data_dir``. The
    roster carries no personal column.
    """
    t = Tables(spark, data_dir)
    located = stored(_sites_with_legislators(t, sheets.scan_sheet(spark, site_file, sheets.SITE_HEADERS)))
    students = sheets.scan_sheet(spark, student_file, sheets.STUDENT_HEADERS)
    write_table(ops.site_directory(located), f"{out_dir}/site_directory")
    write_table(ops.student_roster(students, _income_limits(t), leg.legislators_by_facility(located)), f"{out_dir}/student_roster")


def children_by_legislator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children at the sites of each legislator's district: all, distinct, from the same town, of low income."""
    return ops.children_by_legislator(student_roster(spark, data_dir))


def site_lookup_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring both stored lookups up to date and return the keys that still have to be asked.

    The newest usable answer of each address and of each point is written to ``addresses``
    and ``points`` in the new folder ``out_dir`` (by default to the session's checkpoint
    folder); the result is worked out from what was written.
    """
    t = Tables(spark, data_dir)
    lookups = []
    for name, answers in (("addresses", ops.newest_address_answers(t.lookup_answer)),
                          ("points", leg.newest_point_answers(t.lookup_answer))):
        if out_dir is None:
            lookups.append(stored(answers))
        else:
            answers.write.parquet(f"{out_dir}/{name}")
            lookups.append(spark.read.schema(answers.schema).parquet(f"{out_dir}/{name}"))
    addresses, points = lookups
    return ops.missing_answers(_located_sites(t, addresses), points)


def district_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senate and house districts with the people who hold their seats."""
    t = Tables(spark, data_dir)
    roster = sheet_rows(t.source_sheet, "legislator")
    areas = t.area_boundary.select("level", "geo_id", "name", "state_id", "senate_district_id", "house_district_id")
    return leg.district_roster(areas, roster, "senate").unionByName(leg.district_roster(areas, roster, "house"))


def boundary_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One geometry table row per area, with its centroid and, for districts, its legislators."""
    t = Tables(spark, data_dir)
    return spatial.boundary_layer_tables(t.area_boundary, sheet_rows(t.source_sheet, "legislator"))


def run_boundary_layer_tables(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the geometry tables, one partition per level; a rerun replaces them."""
    spatial.write_geometry_tables(boundary_layer_tables(spark, data_dir), out_path)
