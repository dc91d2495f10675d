"""Jobs over child and family records: identity codes, duplicate flags, towns, addresses, facility codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.functions import text
from carestat.operators import identity
from carestat.sources.tables import Tables


def identity_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer code per child record for its exact (names, birth date) identity."""
    return identity.identity_codes(Tables(spark, data_dir).child_record)


def exact_duplicate_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every child record whose exact identity occurs more than once."""
    return identity.exact_duplicate_flag(Tables(spark, data_dir).child_record)


def clean_family_towns(spark: SparkSession, data_dir: str, rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """Cleaned family towns: underscores to spaces, trimmed, title-cased, village aliases applied."""
    h = Tables(spark, data_dir).household
    return h.select(F.col("id").alias("family_id"), text.alias_towns(text.clean_label(F.col("town")), rules or []).alias("town_clean"))


def compose_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-line family address and its lookup form."""
    h = Tables(spark, data_dir).household
    parts = [F.col("streetAddress"), F.col("town"), F.col("state"), F.col("zipCode")]
    return h.select(F.col("id").alias("family_id"), text.compose_address(*parts).alias("full_address"),
                    text.lookup_address(*parts).alias("lookup_address"))


def facility_code(spark: SparkSession, data_dir: str, corrections: dict[str, str] | None = None) -> DataFrame:
    """Standard ``FC`` + ten-digit facility code per site."""
    s = Tables(spark, data_dir).care_site
    return s.select(F.col("id").alias("site_id"), text.facility_code(F.col("facilityCode"), corrections).alias("facility_code"))


# Reference SQL (DuckDB dialect).
IDENTITY_CODES_SQL = """
WITH k AS (SELECT id, lower(firstName) AS f, lower(middleName) AS m, lower(lastName) AS l, birthdate AS b FROM child_record),
d AS (SELECT f, m, l, b, row_number() OVER (ORDER BY f ASC NULLS FIRST, m ASC NULLS FIRST, l ASC NULLS FIRST,
        b ASC NULLS FIRST) - 1 AS identity_code FROM (SELECT DISTINCT f, m, l, b FROM k))
SELECT k.id AS child_id, d.identity_code FROM k JOIN d
  ON k.f IS NOT DISTINCT FROM d.f AND k.m IS NOT DISTINCT FROM d.m AND k.l IS NOT DISTINCT FROM d.l
  AND k.b IS NOT DISTINCT FROM d.b
"""
EXACT_DUPLICATE_FLAG_SQL = """
SELECT id AS child_id, copies > 1 AS is_duplicate, copies FROM (
  SELECT id, count(*) OVER (PARTITION BY lower(firstName), lower(middleName), lower(lastName), birthdate) AS copies
  FROM child_record)
"""
COMPOSE_ADDRESS_SQL = """
SELECT id AS family_id, concat_ws(' ', streetAddress, town, state, zipCode) AS full_address,
  concat_ws(' ', coalesce(streetAddress, '1 Main'), town, state, zipCode) AS lookup_address FROM household
"""
FACILITY_CODE_SQL = """
SELECT id AS site_id, CASE WHEN facilityCode IS NOT NULL THEN 'FC' || lpad(t, CAST(greatest(length(t), 10) AS INTEGER), '0') END AS facility_code
FROM (SELECT id, facilityCode,
  trim(replace(replace(split_part(CAST(facilityCode AS VARCHAR), ' or ', 1), 'Annex to', ''), '?', ''), ' ') AS t
  FROM care_site)
"""
