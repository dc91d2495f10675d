"""Spreadsheets exported as delimited text: headers as people typed them, every value as text."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Headers of the exported sheets, as :func:`clean_header` leaves them, and the columns they become.
STUDENT_HEADERS = {
    "C4K Region": "region",
    "Child First Name": "first_name",
    "Child Middle Name": "middle_name",
    "Child Last Name": "last_name",
    "Child Date of Birth": "date_of_birth",
    "SASID if available": "sasid",
    "Family street address": "street_address",
    "Family town of residence": "family_town",
    "City ECE Site": "site_town",
    "Race of Child For Reporting": "race",
    "Ethnicity Not Hispanic or Latinx, Hispanic or Latinx - rev": "ethnicity",
    "Gender Female, Male, Nonbinary, Unknown": "gender",
    "Household size": "household_size",
    "Annual household income_x": "annual_income",
    "ECIS/PSIS Facility Code": "facility_code",
    "Total All Spaces # Spaces Feb 2020": "program_total_spaces",
}
SITE_HEADERS = {
    "PROGRAM/SITE/SUBGRANTEE Registry Licensed Name ALL [ECE Division Contact List]": "site_name",
    "FACILITY CODE ECIS & PSIS": "facility_code",
    "Town Code": "town_code",
    "Total Preschool Spaces # Spaces Feb 2020": "preschool_spaces",
    "Total Infant/Toddler Spaces # Spaces Feb 2020": "infant_toddler_spaces",
    "Total School Age Spaces # Spaces Feb 2020": "school_age_spaces",
    "Total All Spaces Sum Spaces Feb 2020": "all_spaces",
    "ADDRESS [ECE]": "address",
    "TOWN [ECE]": "town",
    "ZIP [ECE]": "zip_code",
}


def clean_header(name: str) -> str:
    """A header without round brackets, outer spaces and line breaks."""
    return re.sub(r"\s+", " ", re.sub(r"[()]", "", name)).strip()


def scan_sheet(spark: SparkSession, path: str, headers: dict[str, str], sep: str = "\t") -> DataFrame:
    """The columns of an exported sheet that ``headers`` names, as text, and ``sheet_row``.

    Other columns are left out; of several with one cleaned header the first counts. A
    header that is missing raises an error that names it. Blank cells are null, and
    quoted cells may hold line breaks.
    """
    raw = spark.read.options(header="true", sep=sep, multiLine="true", escape='"').csv(path)
    # With a header that repeats, Spark adds each column's position to its name.
    names = [clean_header(c) for c in raw.columns]
    repeated = [re.sub(rf"{i}$", "", name) for i, name in enumerate(names)]
    places = {}
    for i, name in enumerate(names):
        places.setdefault(name if name in headers else repeated[i], i)
    missing = [h for h in headers if h not in places]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    sheet = raw.toDF(*[f"c{i}" for i in range(len(names))])
    return sheet.select(
        F.monotonically_increasing_id().alias("sheet_row"), *[F.col(f"c{places[h]}").alias(column) for h, column in headers.items()]
    )
