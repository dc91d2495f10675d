"""Declared schemas of the program tables and a reader that enforces them.

Every table is read with its schema declared up front, never inferred, so result
types cannot drift with the files. Column pruning and filter pushdown reach the
Parquet scan directly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _S, _D, _TS, _B, _DB, _I = (
    T.LongType(), T.StringType(), T.DateType(), T.TimestampType(), T.BooleanType(), T.DoubleType(), T.IntegerType()
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POINT = T.StructType([T.StructField("x", _DB), T.StructField("y", _DB)])
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(RING)
MULTIPOLYGON = T.ArrayType(POLYGON)


def _text(names: str) -> T.StructType:
    return _schema(*[(n, _S) for n in names.split()])


# One struct per spreadsheet; a row fills the struct of its own sheet.
SHEETS = {
    "site_sheet": _text("site_name facility_code town_code preschool_spaces infant_toddler_spaces school_age_spaces "
                        "all_spaces address town zip_code"),
    "student_sheet": _text("region first_name middle_name last_name date_of_birth sasid street_address family_town "
                           "site_town race ethnicity gender household_size annual_income facility_code "
                           "program_total_spaces"),
    "legislator": _text("id state_id name given_name family_name current_party current_chamber current_district"),
    "need_report": _text("city demand_infantstoddlers supply_infantstoddlers demand_preschoolers supply_preschoolers"),
    "income_limit": _schema(("family_size", _L), ("state_median_income_75_pct", _DB),
                            ("federal_poverty_level_200_pct", _DB), ("state_median_income", _DB),
                            ("federal_poverty_level", _DB)),
    "bundle_rule": _schema(("field", _S), ("is_substring", _B), ("target", _S), ("weight", _DB)),
}
ADDRESS_MATCH = _schema(("x", _DB), ("y", _DB), ("city", _S), ("matched_address", _S))
LEGISLATOR_MATCH = _schema(("id", _S), ("name", _S), ("given_name", _S), ("family_name", _S), ("party", _S),
                           ("current_role", _text("title district")))

SCHEMAS: dict[str, T.StructType] = {
    "reporting_period": _schema(("id", _L), ("type", _S), ("period", _D), ("periodStart", _D), ("periodEnd", _D)),
    "provider_org": _schema(("id", _L), ("providerName", _S)),
    "care_site": _schema(
        ("id", _L), ("organizationId", _L), ("siteName", _S), ("facilityCode", _L), ("region", _S),
        ("titleI", _B), ("licenseNumber", _L),
    ),
    "funding_space": _schema(
        ("id", _L), ("organizationId", _L), ("source", _S), ("ageGroup", _S), ("time", _S), ("capacity", _L)
    ),
    "household": _schema(
        ("id", _L), ("streetAddress", _S), ("town", _S), ("state", _S), ("zipCode", _S), ("homelessness", _S),
        ("deletedDate", _TS),
    ),
    "child_record": _schema(
        ("id", _S), ("familyId", _L), ("organizationId", _L), ("birthdate", _D), ("sasid", _S), ("uniqueId", _S),
        ("firstName", _S), ("middleName", _S), ("lastName", _S), ("birthState", _S), ("foster", _S), ("gender", _S),
        ("hispanicOrLatinxEthnicity", _S), ("dualLanguageLearner", _S), ("receivesDisabilityServices", _S),
        ("americanIndianOrAlaskaNative", _B), ("asian", _B), ("blackOrAfricanAmerican", _B),
        ("nativeHawaiianOrPacificIslander", _B), ("white", _B), ("deletedDate", _TS),
    ),
    "enrollment": _schema(
        ("id", _L), ("childId", _S), ("siteId", _L), ("ageGroup", _S), ("entry", _D), ("exit", _D),
        ("createdDate", _TS), ("deletedDate", _TS),
    ),
    "funding": _schema(
        ("id", _L), ("enrollmentId", _L), ("fundingSpaceId", _L), ("firstReportingPeriodId", _L),
        ("lastReportingPeriodId", _L), ("deletedDate", _TS),
    ),
    "income_determination": _schema(
        ("id", _L), ("familyId", _L), ("income", _DB), ("numberOfPeople", _L), ("incomeNotDisclosed", _B),
        ("determinationDate", _D), ("deletedDate", _TS),
    ),
    # Stored geocoder answers are text end to end, exactly as the service returns them.
    "geocode_response": _schema(
        ("child_id", _S), ("input_address", _S), ("range_match_indicator", _S), ("match_type", _S),
        ("match_address", _S), ("match_location", _S), ("tiger_line_id", _S), ("tiger_line_side_id", _S),
    ),
    "area_boundary": _schema(
        ("level", _S), ("geo_id", _S), ("name", _S), ("state_id", _S), ("county_id", _S), ("town_id", _S),
        ("house_district_id", _S), ("senate_district_id", _S), ("tract_id", _S), ("block_id", _S), ("srid", _I),
        ("geometry", MULTIPOLYGON),
    ),
    "census_values": _schema(("geo_id", _S), ("geo_name", _S), ("code", _S), ("label", _S), ("value", _DB)),
    "source_sheet": _schema(("sheet_row", _L), *SHEETS.items()),
    # Stored answers of three lookup services; a row fills the columns of one.
    "lookup_answer": _schema(
        ("answer_id", _L), ("answered_at", _TS), ("address", _S), ("matches", T.ArrayType(ADDRESS_MATCH)),
        ("lat", _DB), ("lon", _DB), ("results", T.ArrayType(LEGISLATOR_MATCH)),
        ("response", T.ArrayType(T.ArrayType(_S))),
    ),
    "report_cell": _schema(("file", _S), ("sheet", _L), ("row", _L), ("col", _L), ("value", _S)),
    "town_profile": _schema(("geo_id", _S), ("field", _S), ("value", _DB)),
    "nation": _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I)),
    "customer": _schema(("c_custkey", _L), ("c_nationkey", _I)),
    "supplier": _schema(("s_suppkey", _L), ("s_nationkey", _I)),
    "pages": _schema(("page_id", _L), ("url", _S), ("html", _S)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    The schema is given to the reader, so no file footers are read to infer it and
    only the declared columns are scanned; Parquet widens compatible physical types
    (int to bigint, float to double) on read.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def sheet_rows(source_sheet: DataFrame, sheet: str) -> DataFrame:
    """The rows of one spreadsheet: ``sheet_row`` and the fields of its struct."""
    return source_sheet.where(F.col(sheet).isNotNull()).select("sheet_row", f"{sheet}.*")


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).enrollment``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
