"""Census jobs: town demand and eligibility, derived variables, the wide table and ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.operators import estimates as est
from carestat.operators import profiles
from carestat.sources import lookups
from carestat.sources.sinks import write_table
from carestat.sources.tables import Tables, sheet_rows

# Default variable spec: (variable name, survey code). A name listed with several
# codes is their sum.
DEFAULT_SPEC = [
    ("total population", est.POPULATION),
    ("housing units", est.HOUSING_UNITS),
    ("pop_male_under_5", est.MALE_UNDER_5),
    ("pop_female_under_5", est.FEMALE_UNDER_5),
    ("median family income", est.MEDIAN_FAMILY_INCOME),
    *[("ratio of income to poverty level - under 2.0", c) for c in est.UNDER_2X_POVERTY_ALL],
    *[("children under 6 ratio of income to poverty level - under 2.0", c) for c in est.UNDER_2X_POVERTY_UNDER_6],
    ("children under 6 by parent employment status - all categories", est.PARENTS_WORK_TOTAL),
    *[("children under 6 by parent employment status - parents in labor force", c) for c in est.PARENTS_WORKING],
]

# Household size, poverty guideline and 50% of state median income (published program table).
SMI_POVERTY_LIMITS = [
    (1, 31370.56, 12880.0),
    (2, 41023.04, 17420.0),
    (3, 50675.52, 21960.0),
    (4, 60328.00, 26500.0),
    (5, 69980.48, 31040.0),
    (6, 79632.96, 35580.0),
    (7, 81442.80, 40120.0),
]


def _values(spark: SparkSession, data_dir: str, sentinels_to_null: bool = True) -> DataFrame:
    return est.clean_values(Tables(spark, data_dir).census_values, sentinels_to_null)


def census_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored survey answers as long rows, codes named by the labels of the estimates table."""
    t = Tables(spark, data_dir)
    names = t.census_values.groupBy("code").agg(F.min("label").alias("name"))
    return lookups.census_responses(t.lookup_answer.where(F.col("response").isNotNull()), names)


def bundle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Town demographics bundled into model features by the rules of the rule sheet."""
    t = Tables(spark, data_dir)
    return profiles.bundle_features(t.town_profile, sheet_rows(t.source_sheet, "bundle_rule"))


def demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per town: working-parent demand and the income-eligible population range."""
    return est.town_demand(_values(spark, data_dir)).drop("geo_id")


def run_demand_report(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the town demand table as CSV; county and town codes stay zero-padded text."""
    write_table(demand_report(spark, data_dir), out_path, fmt="csv")


def alternative_demand_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three simpler demand estimates per town."""
    return est.alternative_demand(_values(spark, data_dir))


def demand_by_block_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working-parent demand per block group."""
    return est.block_group_demand(_values(spark, data_dir))


def census_variables(spark: SparkSession, data_dir: str, spec=None) -> DataFrame:
    """Spec-driven variables per geography; stored values are kept as they are."""
    return est.derive_variables(_values(spark, data_dir, sentinels_to_null=False), spec or DEFAULT_SPEC)


def census_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per geography; sentinels as nulls, all-null codes dropped."""
    return est.wide_table(_values(spark, data_dir))


def weighted_threshold_ratio(spark: SparkSession, data_dir: str, limits=None) -> DataFrame:
    """Household-weighted ratio of the 75% median-income limit to the poverty line."""
    return est.weighted_threshold_ratio(_values(spark, data_dir), limits or SMI_POVERTY_LIMITS)


_CLEAN = "(SELECT DISTINCT geo_id, geo_name, code, label, CASE WHEN value >= 0 THEN value END AS value FROM census_values)"
_TOWNS = f"""(SELECT DISTINCT geo_id, replace(split_part(geo_name, ',', 1), ' town', '') AS town,
  substr(geo_id, 3, 3) AS county_code, substr(geo_id, 6, 5) AS town_code
  FROM {_CLEAN} WHERE split_part(geo_name, ',', 1) LIKE '%town%')"""


def _strict(codes) -> str:
    lst = ", ".join(f"'{c}'" for c in codes)
    return (f"CASE WHEN count(value) FILTER (WHERE code IN ({lst})) = {len(codes)} "
            f"THEN sum(value) FILTER (WHERE code IN ({lst})) END")


def _val(code) -> str:
    return f"max(value) FILTER (WHERE code = '{code}')"


_WORKING_DEMAND = f"""(SELECT geo_id, CAST(ceil(poor6 * (CASE WHEN allp <> 0 THEN working / allp END)) AS BIGINT) AS demand
  FROM (SELECT geo_id, {_strict(est.UNDER_2X_POVERTY_UNDER_6)} AS poor6, {_strict(est.PARENTS_WORKING)} AS working,
        {_val(est.PARENTS_WORK_TOTAL)} AS allp FROM {_CLEAN} GROUP BY geo_id))"""
_BOUND = ("CASE WHEN split_part(label, '!!', -1) LIKE 'Under%' THEN 0.0 "
          "ELSE TRY_CAST(regexp_extract(split_part(label, '!!', -1), '^\\s*([0-9]*\\.?[0-9]+)', 1) AS DOUBLE) END")
_ELIGIBLE = f"""(SELECT geo_id, mn AS eligible_min, mn + 0.44 * cut AS eligible_mid, mn + cut AS eligible_max FROM (
  SELECT geo_id, sum(value) FILTER (WHERE b < 3.0) AS mn, max(value) FILTER (WHERE b = 3.0) AS cut
  FROM (SELECT *, {_BOUND} AS b FROM {_CLEAN} WHERE code IN ({", ".join(f"'{c}'" for c in est.POVERTY_BANDS_UNDER_6)}))
  GROUP BY geo_id))"""

# Reference SQL (DuckDB dialect) for the census jobs.
DEMAND_REPORT_SQL = f"""
SELECT t.town, t.county_code, t.town_code, d.demand, e.eligible_min, e.eligible_mid, e.eligible_max
FROM {_TOWNS} t LEFT JOIN {_WORKING_DEMAND} d USING (geo_id) LEFT JOIN {_ELIGIBLE} e USING (geo_id)
"""
ALTERNATIVE_DEMAND_ESTIMATES_SQL = f"""
WITH g AS (SELECT geo_id, {_strict([est.MALE_UNDER_5, est.FEMALE_UNDER_5])} AS u5, {_val(est.POPULATION)} AS pop,
  {_strict(est.UNDER_2X_POVERTY_ALL)} AS poor, {_val(est.HOUSING_UNITS)} AS housing FROM {_CLEAN} GROUP BY geo_id)
SELECT t.town, t.county_code, t.town_code, CAST(ceil(0.5 * u5) AS BIGINT) AS demand_half,
  CAST(ceil((poor / CASE WHEN pop <> 0 THEN pop END) * u5) AS BIGINT) AS demand_poverty,
  CAST(ceil(((housing / CASE WHEN pop <> 0 THEN pop END) * 0.5) * u5) AS BIGINT) AS demand_housing
FROM {_TOWNS} t LEFT JOIN g USING (geo_id)
"""
DEMAND_BY_BLOCK_GROUP_SQL = f"""
SELECT g.geo_id, substr(g.geo_id, 6, 6) AS tract_id, substr(g.geo_id, 12, 1) AS block_id, d.demand
FROM (SELECT DISTINCT geo_id FROM census_values WHERE geo_name LIKE 'Block Group%') g
LEFT JOIN {_WORKING_DEMAND} d USING (geo_id)
"""
CENSUS_VARIABLES_SQL = (
    "WITH spec(name, code) AS (VALUES " + ", ".join(f"('{n}', '{c}')" for n, c in DEFAULT_SPEC) + "), "
    "v AS (SELECT DISTINCT * FROM census_values), "
    "sizes AS (SELECT name, count(*) AS k FROM spec GROUP BY name), "
    "grid AS (SELECT DISTINCT v.geo_id, sizes.name, sizes.k FROM v CROSS JOIN sizes), "
    "sums AS (SELECT v.geo_id, spec.name, sum(v.value) AS s, count(v.value) AS n FROM v JOIN spec USING (code) GROUP BY ALL) "
    "SELECT grid.geo_id, grid.name, CASE WHEN sums.n = grid.k THEN sums.s END AS value "
    "FROM grid LEFT JOIN sums ON sums.geo_id = grid.geo_id AND sums.name = grid.name"
)
WEIGHTED_THRESHOLD_RATIO_SQL = (
    "WITH lim(household_size, smi_50, poverty_level) AS (VALUES "
    + ", ".join(str(r) for r in SMI_POVERTY_LIMITS)
    + f"), towns AS (SELECT DISTINCT geo_id FROM {_TOWNS}), "
    f"hh AS (SELECT code, sum(value) AS households FROM {_CLEAN} WHERE value IS NOT NULL "
    "AND geo_id IN (SELECT geo_id FROM towns) GROUP BY code), "
    "w AS (SELECT lim.*, household_size * coalesce(hh.households, 0) AS w FROM lim "
    "LEFT JOIN hh ON hh.code = printf('X11016_%03dE', household_size + 1)) "
    "SELECT CASE WHEN sum(w) <> 0 THEN sum(w * 1.5 * smi_50 / poverty_level) / sum(w) END AS ratio FROM w"
)
