"""Access jobs: where children travel for care, spaces near their homes, unofficial town names and unmatched sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.functions import text
from carestat.operators import access, spatial
from carestat.plans.census import demand_by_block_group
from carestat.plans.enrollment import DEFAULT_MONTH, enrollment_snapshot
from carestat.plans.geography import geocode_people
from carestat.plans.sites import located_site_rows, site_directory, student_roster
from carestat.sources.tables import Tables
from carestat.storage import stored


def _towns(t: Tables) -> DataFrame:
    return t.area_boundary.where(F.col("level") == "town")


def care_commuting_flows(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Funded children of a month by town of residence and town of the site they attend."""
    code = text.facility_code(F.col("facility_code")).alias("facility_code")
    attendance = enrollment_snapshot(spark, data_dir, month).select(F.col("source_child_id").alias("child_id"), code)
    homes = geocode_people(spark, data_dir).where("town_geo_id is not null").select(
        "child_id", F.col("town_geo_id").alias("home_town_geo_id")).distinct()
    sites = site_directory(spark, data_dir).select(
        "facility_code", F.col("longitude").alias("lon"), F.col("latitude").alias("lat")).where("facility_code is not null").distinct()
    inside = spatial.locate_points(sites, _towns(Tables(spark, data_dir)))
    towns = sites.join(inside, ["lon", "lat"]).select("facility_code", F.col("geo_id").alias("site_town_geo_id")).distinct()
    return access.commuting_flows(attendance, homes, towns)


def spaces_within_reach(spark: SparkSession, data_dir: str, radius_km: float = 10.0) -> DataFrame:
    """Per block group, the sites and spaces within ``radius_km``, and spaces per child shared with its neighbours."""
    areas = Tables(spark, data_dir).area_boundary.where(F.col("level") == "block_group")
    centres = stored(spatial.projected_centroid(areas).select("geo_id", "lat", "long"))  # long expressions, used many times
    places = demand_by_block_group(spark, data_dir).select("geo_id", "demand").join(centres, "geo_id", "left")
    sites = located_site_rows(spark, data_dir).select(
        F.col("sheet_row").alias("site"), text.coerce_number(F.col("all_spaces")).cast("long").alias("spaces"), "latitude", "longitude")
    return access.spaces_within_reach(places, sites, radius_km)


def town_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which town each unofficial place name in family addresses belongs to, from where its children live."""
    t = Tables(spark, data_dir)
    place = text.clean_label(F.col("town")).alias("place")
    homes = geocode_people(spark, data_dir).select("child_id", "town_geo_id").distinct()
    children = spatial.active_children(t.child_record, t.household).select("child_id", place).join(homes, "child_id")
    towns = _towns(t).select(F.col("geo_id").alias("town_geo_id"), F.col("name").alias("town_name")).distinct()
    return access.place_towns(children, towns, spatial.UNDEFINED_AREA)


def unmatched_roster_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster children whose facility code matches no site, per code and town, with similar codes of that town."""
    sites = site_directory(spark, data_dir).select("facility_code", text.clean_label(F.col("town")).alias("site_town"))
    return access.similar_codes(student_roster(spark, data_dir).select("facility_code", "site_town"), sites)
