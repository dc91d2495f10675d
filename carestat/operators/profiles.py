"""Town demographics reduced to model features by rules kept as data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.operators.stats import with_global_stats, with_row

YEAR_BUILT = "median year housing unit was built"
YEAR_BUILT_REBASED = "median year of home construction after "


def bundle_features(profile: DataFrame, rules: DataFrame) -> DataFrame:
    """``(geo_id, feature, value)`` from ``profile`` (geo_id, field, value) and ``rules``.

    A rule matches the field it names, or every field containing its text when
    ``is_substring``. Matched fields disappear; their weighted sum becomes the rule's
    ``target``, if it has one, for every town: null when a part is null or missing. Other
    fields stay, but for the construction year, which counts from the earliest known one
    (0 when unknown); without any known year that field stays as it is.
    """
    # The rule list is a short configuration table; it travels as one array to the distinct field names.
    listed = with_row(profile.select("field").distinct(), rules.agg(F.collect_list(
        F.struct("field", F.coalesce("is_substring", F.lit(False)).alias("within"), "target", "weight")).alias("rules")))
    applies = F.filter("rules", lambda r: (F.col("field") == r["field"]) | (
        r["within"] & F.col("field").contains(r["field"])))
    matches = listed.select("field", F.explode(applies).alias("rule")).select("field", "rule.target", "rule.weight")

    part = F.col("weight") * F.col("value")
    sums = profile.join(matches.where(F.col("target").isNotNull()), "field").groupBy("geo_id", "target").agg(
        F.sum(part).alias("total"), F.count(part).alias("known"))
    needed = rules.where(F.col("target").isNotNull()).select("target").distinct().join(
        matches.groupBy("target").agg(F.count(F.lit(1)).alias("needed")), "target", "left")
    towns = with_row(profile.select("geo_id").distinct(),
                     needed.agg(F.collect_list(F.struct("target", "needed")).alias("targets")))
    bundled = towns.select("geo_id", F.inline("targets")).join(sums, ["geo_id", "target"], "left").select(
        "geo_id", F.col("target").alias("feature"), F.when(F.col("known") == F.col("needed"), F.col("total")).alias("value"))

    is_year = F.col("field") == YEAR_BUILT
    rest = with_global_stats(profile.join(matches.select("field").distinct(), "field", "left_anti"),
                             F.min(F.when(is_year & (F.col("value") > 0), F.col("value"))).alias("first_year"))
    rebased = is_year & F.col("first_year").isNotNull()
    return bundled.unionByName(rest.select(
        "geo_id",
        F.when(rebased, F.concat(F.lit(YEAR_BUILT_REBASED), F.col("first_year").cast("long"))).otherwise(
            F.col("field")).alias("feature"),
        F.when(rebased, F.greatest(F.coalesce(F.col("value") - F.col("first_year"), F.lit(0.0)), F.lit(0.0))).otherwise(
            F.col("value")).alias("value")))
