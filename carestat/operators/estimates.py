"""Census estimates: cleaning, spec-driven variables, a wide table and demand/eligibility estimates.

Census data arrives long: one row per (geography, code). Everything here stays long
until the last step and turns codes into columns with conditional aggregation over
a fixed list of codes, so each estimate is one grouped aggregate per geography.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Survey codes used by the estimates.
POPULATION = "X01003_001E"
HOUSING_UNITS = "X25001_001E"
MALE_UNDER_5, FEMALE_UNDER_5 = "X01001_003E", "X01001_027E"
MEDIAN_FAMILY_INCOME = "X19119_001E"
POVERTY_BANDS_ALL = [f"X17024_{i:03d}E" for i in range(2, 14)]
POVERTY_BANDS_UNDER_6 = [f"X17024_{i:03d}E" for i in range(15, 27)]
UNDER_2X_POVERTY_ALL = [f"X17024_{i:03d}E" for i in range(2, 10)]
UNDER_2X_POVERTY_UNDER_6 = [f"X17024_{i:03d}E" for i in range(15, 23)]
PARENTS_WORK_TOTAL = "X23008_001E"
PARENTS_WORKING = ["X23008_002E", "X23008_003E", "X23008_004E"]
HOUSEHOLD_SIZE_CODES = [f"X11016_{i:03d}E" for i in range(2, 9)]

# Code catalog in its published order (population, housing, under-fives, income,
# poverty bands, parents' work, household sizes); orders the wide table's columns.
CODE_CATALOG = (
    [POPULATION, HOUSING_UNITS, MALE_UNDER_5, FEMALE_UNDER_5, MEDIAN_FAMILY_INCOME, "X19119_009E"]
    + POVERTY_BANDS_ALL + POVERTY_BANDS_UNDER_6 + [f"X23008_{i:03d}E" for i in range(1, 7)] + HOUSEHOLD_SIZE_CODES
)

ELIGIBILITY_CUTOFF = 3.0
CUTOFF_BUCKET_SHARE = 0.44
UNDEFINED_AREA = "County subdivisions not defined"


def clean_values(census_values: DataFrame, sentinels_to_null: bool = True) -> DataFrame:
    """Distinct rows; with ``sentinels_to_null`` negative values (survey sentinels) become null."""
    df = census_values.distinct()
    if sentinels_to_null:
        df = df.withColumn("value", F.when(F.col("value") >= 0, F.col("value")))
    return df


def place_name(geo_name: Column) -> Column:
    """Text of a geography name before its first comma."""
    return F.substring_index(geo_name, ",", 1)


def is_town(geo_name: Column) -> Column:
    return place_name(geo_name).contains("town")


def town_name(geo_name: Column) -> Column:
    return F.replace(place_name(geo_name), F.lit(" town"), F.lit(""))


def code_value(code: str) -> Column:
    """Aggregate picking the value of ``code`` within a geography group (null when absent)."""
    return F.max(F.when(F.col("code") == code, F.col("value")))


def strict_sum(codes: list[str]) -> Column:
    """Aggregate: sum of the values of ``codes``; null unless every code has a non-null value."""
    in_set = F.col("code").isin(*codes)
    return F.when(
        F.count(F.when(in_set, F.col("value"))) == F.lit(len(codes)), F.sum(F.when(in_set, F.col("value")))
    )


def town_rows(values: DataFrame) -> DataFrame:
    """Town geographies: ``geo_id``, ``town``, ``county_code``, ``town_code``."""
    return (
        values.select("geo_id", "geo_name").distinct()
        .where(is_town(F.col("geo_name")))
        .select(
            "geo_id", town_name(F.col("geo_name")).alias("town"),
            F.substring("geo_id", 3, 3).alias("county_code"), F.substring("geo_id", 6, 5).alias("town_code"),
        )
    )


def working_parent_demand(values: DataFrame) -> DataFrame:
    """Per geography: ceil(poor6 * ((both + father only + mother only working) / all)).

    poor6 is the number of children under six below twice the poverty line; any
    missing input or a zero divisor gives null. The multiplication order is kept
    because ``ceil`` magnifies rounding differences.
    """
    per_geo = values.groupBy("geo_id").agg(
        strict_sum(UNDER_2X_POVERTY_UNDER_6).alias("poor6"),
        strict_sum(PARENTS_WORKING).alias("working"),
        code_value(PARENTS_WORK_TOTAL).alias("all_parents"),
    )
    share = F.when(F.col("all_parents") != 0, F.col("working") / F.col("all_parents"))
    return per_geo.select("geo_id", F.ceil(F.col("poor6") * share).cast("long").alias("demand"))


def bucket_bound(label: Column) -> Column:
    """Lower bound of an income-to-poverty bucket from the last ``!!`` segment of its label.

    ``Under ...`` is 0; otherwise the first number of the segment (null if none).
    """
    last = F.substring_index(label, "!!", -1)
    return F.when(last.startswith("Under"), F.lit(0.0)).otherwise(
        F.regexp_extract(last, r"^\s*([0-9]*\.?[0-9]+)", 1).try_cast("double")
    )


def eligible_population(values: DataFrame, codes: list[str] = POVERTY_BANDS_UNDER_6,
                        cutoff: float = ELIGIBILITY_CUTOFF, share: float = CUTOFF_BUCKET_SHARE) -> DataFrame:
    """Children below an income cutoff, from income-to-poverty buckets.

    min = sum of non-null buckets with a lower bound under ``cutoff``; mid = min +
    ``share`` * the bucket starting at ``cutoff``; max = min + that bucket.
    """
    buckets = values.where(F.col("code").isin(*codes)).withColumn("bound", bucket_bound(F.col("label")))
    per_geo = buckets.groupBy("geo_id").agg(
        F.sum(F.when(F.col("bound") < cutoff, F.col("value"))).alias("eligible_min"),
        F.max(F.when(F.col("bound") == cutoff, F.col("value"))).alias("cut"),
    )
    return per_geo.select(
        "geo_id", "eligible_min",
        (F.col("eligible_min") + F.lit(share) * F.col("cut")).alias("eligible_mid"),
        (F.col("eligible_min") + F.col("cut")).alias("eligible_max"),
    )


def town_demand(values: DataFrame) -> DataFrame:
    """Per town: working-parent demand and the eligible-population range."""
    return (
        town_rows(values)
        .join(working_parent_demand(values), "geo_id", "left")
        .join(eligible_population(values), "geo_id", "left")
        .select("geo_id", "town", "county_code", "town_code", "demand", "eligible_min", "eligible_mid", "eligible_max")
    )


def alternative_demand(values: DataFrame) -> DataFrame:
    """Per town: half of under-fives, poverty share of under-fives, and housing share of under-fives."""
    per_geo = values.groupBy("geo_id").agg(
        strict_sum([MALE_UNDER_5, FEMALE_UNDER_5]).alias("u5"),
        code_value(POPULATION).alias("pop"),
        strict_sum(UNDER_2X_POVERTY_ALL).alias("poor"),
        code_value(HOUSING_UNITS).alias("housing"),
    )
    pop = F.when(F.col("pop") != 0, F.col("pop"))
    est = per_geo.select(
        "geo_id",
        F.ceil(F.lit(0.5) * F.col("u5")).cast("long").alias("demand_half"),
        F.ceil((F.col("poor") / pop) * F.col("u5")).cast("long").alias("demand_poverty"),
        F.ceil(((F.col("housing") / pop) * F.lit(0.5)) * F.col("u5")).cast("long").alias("demand_housing"),
    )
    return town_rows(values).join(est, "geo_id", "left").select(
        "town", "county_code", "town_code", "demand_half", "demand_poverty", "demand_housing"
    )


def block_group_demand(values: DataFrame) -> DataFrame:
    """Working-parent demand for every block group, with its tract and block ids."""
    groups = values.select("geo_id", "geo_name").distinct().where(F.col("geo_name").startswith("Block Group"))
    return (
        groups.select("geo_id").distinct()
        .join(working_parent_demand(values), "geo_id", "left")
        .select("geo_id", F.substring("geo_id", 6, 6).alias("tract_id"), F.substring("geo_id", 12, 1).alias("block_id"),
                "demand")
    )


def derive_variables(values: DataFrame, spec: list[tuple[str, str]]) -> DataFrame:
    """Named variables from a spec of (name, code) rows: one code renames, several are summed.

    One row per (geo_id, name) for every geography and every spec name; a sum is null
    when any member is null or missing. The spec is a job parameter, so it is
    broadcast; the geography-by-name grid is made by exploding the spec's names on
    each geography row rather than by a join.
    """
    spark = values.sparkSession
    spec_df = spark.createDataFrame(sorted(set(spec)), "name string, code string")
    sizes = {}
    for name, code in set(spec):
        sizes[name] = sizes.get(name, 0) + 1
    size_col = F.element_at(F.create_map(*[x for n, k in sorted(sizes.items()) for x in (F.lit(n), F.lit(k))]),
                            F.col("name"))
    sums = (
        values.join(F.broadcast(spec_df), "code")
        .groupBy("geo_id", "name")
        .agg(F.sum("value").alias("s"), F.count("value").alias("n"))
    )
    names = F.array(*[F.lit(n) for n in sorted(sizes)])
    grid = values.select("geo_id").distinct().select("geo_id", F.explode(names).alias("name"))
    return grid.join(sums, ["geo_id", "name"], "left").select(
        "geo_id", "name", F.when(F.col("n") == size_col, F.col("s")).alias("value")
    )


def wide_table(values: DataFrame, catalog: list[str] = CODE_CATALOG) -> DataFrame:
    """One row per geography with one column per code; entirely null codes are left out.

    Which codes carry any value is a one-row-per-code aggregate, the only thing
    collected to the driver; the pivot then runs with that explicit value list.
    """
    present = [r["code"] for r in values.groupBy("code").agg(F.count("value").alias("n")).where("n > 0").collect()]
    order = {c: i for i, c in enumerate(catalog)}
    codes = sorted(present, key=lambda c: (order.get(c, len(order)), c))
    names = values.groupBy("geo_id").agg(F.min("geo_name").alias("geo_name"))
    pivoted = values.groupBy("geo_id").pivot("code", codes).agg(F.max("value"))
    return names.join(pivoted, "geo_id").select("geo_id", "geo_name", *[F.col(c).cast("double") for c in codes])


def weighted_threshold_ratio(values: DataFrame, limits: list[tuple[int, float, float]], factor: float = 1.5) -> DataFrame:
    """Household-weighted mean of ``factor`` * SMI50 / poverty line over household sizes.

    The weight of size s is s times the town total of households of s persons.
    """
    spark = values.sparkSession
    towns = values.select("geo_id", "geo_name").distinct().where(is_town(F.col("geo_name"))).select("geo_id")
    counts = (
        values.where(F.col("code").isin(*HOUSEHOLD_SIZE_CODES) & (F.col("value") >= 0))
        .join(towns, "geo_id", "left_semi")
        .groupBy("code").agg(F.sum("value").alias("households"))
    )
    lim = spark.createDataFrame(limits, "household_size int, smi_50 double, poverty_level double").withColumn(
        "code", F.format_string("X11016_%03dE", F.col("household_size") + 1)
    )
    w = F.col("household_size") * F.coalesce(F.col("households"), F.lit(0.0))
    return lim.join(F.broadcast(counts), "code", "left").agg(
        F.try_divide(F.sum(w * F.lit(factor) * F.col("smi_50") / F.col("poverty_level")),
                     F.when(F.sum(w) != 0, F.sum(w))).alias("ratio")
    )


def merge_field_batches(batches: list[DataFrame], key: str = "geo_id") -> DataFrame:
    """Align column batches of one survey pull on the geography key (full outer by name).

    Batches are stacked by name and collapsed with one grouped aggregate, which
    is a single shuffle however many batches a pull was split into.
    """
    stacked = batches[0]
    for b in batches[1:]:
        stacked = stacked.unionByName(b, allowMissingColumns=True)
    cols = [c for c in stacked.columns if c != key]
    return stacked.groupBy(key).agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
