"""Supply-gap jobs over an area table built from the customer and supplier tables.

The area table has one row per nation: demand is its number of customers and supply
its number of suppliers (null when it has none). Both counts are partial
aggregates, so only one row per nation and task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.operators import supply as ops
from carestat.sources.tables import Tables, sheet_rows


def area_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per nation: ``n_nationkey``, ``demand`` (customers, 0 when none), ``supply`` (suppliers or null)."""
    t = Tables(spark, data_dir)
    demand = t.customer.groupBy(F.col("c_nationkey").alias("n_nationkey")).agg(F.count(F.lit(1)).alias("demand"))
    supply = t.supplier.groupBy(F.col("s_nationkey").alias("n_nationkey")).agg(F.count(F.lit(1)).alias("supply"))
    return (
        t.nation.select("n_nationkey")
        .join(demand, "n_nationkey", "left")
        .join(supply, "n_nationkey", "left")
        .select("n_nationkey", F.coalesce("demand", F.lit(0)).cast("long").alias("demand"), F.col("supply").cast("long"))
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply filled with the truncated mean of known supplies."""
    areas = area_supply_demand(spark, data_dir)
    return ops.impute_mean(areas, "supply", out="supply_filled").select("n_nationkey", "demand", "supply", "supply_filled")


def capacity_above_expectation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected supply from each area's share of demand, the surplus and its percentage."""
    areas = ops.impute_mean(area_supply_demand(spark, data_dir), "supply", out="__s")
    return ops.capacity_above_expectation(areas, "demand", "__s").select(
        "n_nationkey", "demand", "supply", "expected", "delta", "cae"
    )


def rank_areas(spark: SparkSession, data_dir: str, n: int = 10, worst: bool = True) -> DataFrame:
    """The ``n`` areas with the least (or most) capacity relative to need."""
    cae = capacity_above_expectation(spark, data_dir)
    return ops.rank_areas(cae, "cae", "n_nationkey", n=n, worst=worst).select(
        "rank", "n_nationkey", "demand", "supply", "cae"
    )


def impute_gaussian(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Placeholder demand replaced by a reproducible draw shaped like supply."""
    areas = area_supply_demand(spark, data_dir)
    return ops.impute_gaussian(
        areas, "demand", "supply", key="n_nationkey", seed=seed, out="demand_filled", flag="is_imputed"
    ).select("n_nationkey", "demand", "demand_filled", "is_imputed")


# Age groups of the published need report, with their demand and supply columns.
NEED_GROUPS = [("infant_toddler", "demand_infantstoddlers", "supply_infantstoddlers"),
               ("preschool", "demand_preschoolers", "supply_preschoolers")]


def unmet_need_report(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Supply against demand per town and age group, from the published need report.

    Rows of totals are dropped, supply is mean-filled, placeholder demand drawn, and each
    group gets its capacity above expectation.
    """
    report = sheet_rows(Tables(spark, data_dir).source_sheet, "need_report").drop("sheet_row")
    numeric = [column for group in NEED_GROUPS for column in group[1:]]
    return ops.unmet_need_by_group(ops.clean_supply_report(report, "city", numeric), "city", NEED_GROUPS, seed)


# Reference SQL (DuckDB dialect).
_AREAS = """(SELECT n.n_nationkey, coalesce(c.n, 0) AS demand, s.n AS supply FROM nation n
  LEFT JOIN (SELECT c_nationkey, count(*) AS n FROM customer GROUP BY 1) c ON c.c_nationkey = n.n_nationkey
  LEFT JOIN (SELECT s_nationkey, count(*) AS n FROM supplier GROUP BY 1) s ON s.s_nationkey = n.n_nationkey)"""
IMPUTE_MEAN_SQL = f"""
SELECT n_nationkey, demand, supply,
  coalesce(supply, CAST(trunc((SELECT avg(supply) FROM {_AREAS})) AS BIGINT)) AS supply_filled FROM {_AREAS}
"""
CAPACITY_ABOVE_EXPECTATION_SQL = f"""
WITH a AS ({IMPUTE_MEAN_SQL}),
k AS (SELECT CASE WHEN sum(demand) <> 0 THEN sum(supply_filled) / sum(demand) END AS k FROM a),
e AS (SELECT a.*, k.k * a.demand AS expected FROM a, k)
SELECT n_nationkey, demand, supply, expected, supply_filled - expected AS delta,
  CASE WHEN expected <> 0 THEN 100 * (supply_filled - expected) / expected END AS cae FROM e
"""
RANK_AREAS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cae ASC, n_nationkey ASC) AS INTEGER) AS rank, n_nationkey, demand, supply, cae
FROM ({CAPACITY_ABOVE_EXPECTATION_SQL}) WHERE cae IS NOT NULL ORDER BY cae ASC, n_nationkey ASC LIMIT 10
"""
