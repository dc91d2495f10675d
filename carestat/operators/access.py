"""Access to care: spaces near where children live, travel to sites, and names of places and sites that don't match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere of Earth's mean radius; coordinates in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(lat: Column, lon: Column, edge_km: float) -> Column:
    """The cube of a grid through the globe that holds a point. Points within ``edge_km`` lie in touching cubes."""
    la, lo = F.radians(lat), F.radians(lon)
    place = (F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la))
    return F.array(*[F.floor(p * EARTH_RADIUS_KM / edge_km) for p in place])


def within_reach(places: DataFrame, sites: DataFrame, radius_km: float) -> DataFrame:
    """``geo_id, demand, site, spaces`` for every site at most ``radius_km`` from a place.

    Places are listed under their own and the touching cubes of a grid, so only
    neighbours are compared.
    """
    edge = max(radius_km, 1e-3) * (1 + 1e-9)
    around = F.array(*[F.array(*[F.lit(x).cast("long") for x in (a, b, c)]) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    listed = places.where("lat is not null and long is not null").withColumn("own", _cube(F.col("lat"), F.col("long"), edge)).select(
        "geo_id", "demand", "lat", "long", F.explode(around).alias("step"), "own"
    ).withColumn("cube", F.zip_with("own", "step", lambda a, b: a + b))
    placed = sites.where("latitude is not null and longitude is not null").withColumn(
        "cube", _cube(F.col("latitude"), F.col("longitude"), edge)
    )
    near = great_circle_km(F.col("lat"), F.col("long"), F.col("latitude"), F.col("longitude")) <= radius_km
    return listed.join(placed, "cube").where(near).select("geo_id", "demand", "site", "spaces")


def spaces_within_reach(places: DataFrame, sites: DataFrame, radius_km: float) -> DataFrame:
    """``geo_id, demand, sites, spaces, spaces_per_child`` of every place.

    Each site's spaces are shared among all children who can reach it, so a place next
    to a large demand gets less of them. ``places`` has one row per ``geo_id`` with its
    ``demand``, ``lat`` and ``long``, null where unknown; ``sites`` one row per site with
    its number ``site``, ``spaces``, ``latitude`` and ``longitude``.
    """
    spaces, demand = F.coalesce("spaces", F.lit(0)).cast("double"), F.coalesce("demand", F.lit(0))
    reach = within_reach(places, sites, radius_km).select("geo_id", "site", spaces.alias("spaces"), demand.alias("demand"))
    totals = reach.groupBy("site").agg(F.sum("demand").alias("total"))
    found = reach.join(totals, "site").groupBy("geo_id").agg(
        F.count(F.lit(1)).alias("sites"), F.sum("spaces").alias("spaces"),
        F.sum(F.when(F.col("total") > 0, F.col("spaces") / F.col("total")).otherwise(0.0)).alias("spaces_per_child"),
    )
    known = F.col("lat").isNotNull()
    return places.join(found, "geo_id", "left").select(
        "geo_id", "demand", *[F.when(known, F.coalesce(c, F.lit(0).cast(t))).alias(c)
                              for c, t in (("sites", "long"), ("spaces", "double"), ("spaces_per_child", "double"))])


def commuting_flows(attendance: DataFrame, homes: DataFrame, site_towns: DataFrame) -> DataFrame:
    """Distinct children per town of residence and town of the site attended; null where a town is unknown.

    ``attendance``: ``child_id, facility_code``. ``homes``: ``child_id, home_town_geo_id``.
    ``site_towns``: ``facility_code, site_town_geo_id``.
    """
    trips = attendance.distinct().join(site_towns, "facility_code", "left").select("child_id", "site_town_geo_id").distinct()
    return trips.join(homes, "child_id", "left").groupBy("home_town_geo_id", "site_town_geo_id").agg(
        F.count_distinct("child_id").alias("children"))


def place_towns(children: DataFrame, towns: DataFrame, undefined: str) -> DataFrame:
    """For places that are no town's name: the towns where their children live, and which of them is the alias.

    ``children``: ``child_id, place, town_geo_id``. ``towns``: ``town_geo_id, town_name`` of
    all town-level areas; homes in the one named ``undefined`` don't count. The alias is the town with most of the place's children, the lowest id on ties.
    """
    official = towns.select(F.lower("town_name").alias("key")).distinct()
    unofficial = children.where("place != ''").withColumn("key", F.lower("place")).join(official, "key", "left_anti")
    known = unofficial.join(towns.where(F.col("town_name") != undefined), "town_geo_id").select("child_id", "place", "town_geo_id", "town_name").distinct()
    totals = known.groupBy("place").agg(F.count_distinct("child_id").alias("everyone"))
    counted = known.groupBy("place", "town_geo_id", "town_name").agg(F.count_distinct("child_id").alias("children"))
    best = Window.partitionBy("place").orderBy(F.desc("children"), "town_geo_id", "town_name")  # at most all towns
    return counted.join(totals, "place").select(
        "place", "town_geo_id", "town_name", "children", (F.col("children") / F.col("everyone")).alias("share"),
        (F.row_number().over(best) == 1).alias("is_alias"))


def similar_codes(roster: DataFrame, sites: DataFrame) -> DataFrame:
    """Roster children whose facility code no site has, per code and town, with codes there that differ by one or two characters.

    ``roster``: ``facility_code, site_town``. ``sites``: ``facility_code, site_town``. A group
    without such a code has one row with nulls.
    """
    known = sites.select("facility_code").distinct()
    groups = roster.join(known, "facility_code", "left_anti").groupBy("facility_code", "site_town").agg(
        F.count(F.lit(1)).alias("students"))
    edits = F.levenshtein("facility_code", "candidate_code")
    candidates = groups.join(
        sites.select(F.col("facility_code").alias("candidate_code"), "site_town").distinct(), "site_town"
    ).where(edits.between(1, 2)).select("facility_code", "site_town", "candidate_code", edits.alias("edit_distance"))
    return groups.join(candidates, ["facility_code", "site_town"], "left").select(
        "facility_code", "site_town", "students", "candidate_code", "edit_distance")
