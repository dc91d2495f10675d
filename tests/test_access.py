"""Access jobs against plain loops over the collected inputs and over made-up rows."""

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from carestat.operators import access
from carestat.plans import access as plan
from carestat.plans import census, geography, sites
from carestat.plans.enrollment import enrollment_snapshot
from carestat.sources.tables import Tables
from tests.test_geography import _covers


def _km(a, b):
    (la, lo), (lb, lp) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def _reach(places, spots, radius):
    near = {p[0]: [s for s in spots if p[2] is not None and s[2] is not None and _km(p[2:], s[2:]) <= radius] for p in places}
    total = Counter()
    for geo, demand, *_ in places:
        for s in near[geo]:
            total[s[0]] += demand or 0
    return {geo: (demand, None, None, None) if lat is None else (
        demand, len(near[geo]), float(sum(s[1] or 0 for s in near[geo])),
        round(sum((s[1] or 0) / total[s[0]] for s in near[geo] if total[s[0]]), 9)) for geo, demand, lat, _ in places}


def _rounded(rows):
    return {r["geo_id"]: (r["demand"], r["sites"], r["spaces"], None if r["spaces_per_child"] is None else round(r["spaces_per_child"], 9)) for r in rows}


def test_spaces_within_reach_equal_plain_loops(spark):
    pick = random.Random(3)
    spot = lambda: (pick.choice([41.3, -0.02, 89.95]) + pick.uniform(-0.1, 0.1), pick.choice([-72.0, 179.98]) + pick.uniform(-0.1, 0.1))
    places = [(f"g{i}", pick.choice([None, 0, i]), *((None, None) if i % 9 == 0 else spot())) for i in range(120)]
    spots = [(i, pick.choice([None, 0, 10 * i]), *((None, None) if i % 7 == 0 else spot())) for i in range(90)]
    places[1], places[2], spots[1] = ("g1", 5, 41.3, -72.0), ("g2", 7, 41.3, -72.0), (1, 30, 41.3, -72.0)
    for radius in (5.0, 14.0, 0.0):
        found = access.spaces_within_reach(
            spark.createDataFrame(places, "geo_id string, demand long, lat double, long double"),
            spark.createDataFrame(spots, "site long, spaces long, latitude double, longitude double"), radius).collect()
        assert len(found) == len(places) and _rounded(found) == _reach(places, spots, radius)


def test_block_groups_share_the_spaces_of_their_sites(spark, data_dir):
    centres = {r["geo_id"]: (r["lat"], r["long"]) for r in geography.projected_centroid(spark, data_dir).where("level = 'block_group'").collect()}
    places = [(r["geo_id"], r["demand"], *centres.get(r["geo_id"], (None, None))) for r in census.demand_by_block_group(spark, data_dir).collect()]
    spots = [(i, r["all_spaces"], r["latitude"], r["longitude"]) for i, r in enumerate(sites.site_directory(spark, data_dir).collect())]
    assert _rounded(plan.spaces_within_reach(spark, data_dir).collect()) == _reach(places, spots, 10.0)


def test_commuting_flows_equal_plain_loops(spark, data_dir):
    towns = [r for r in Tables(spark, data_dir).area_boundary.where("level = 'town'").collect()]
    home, at = defaultdict(set), defaultdict(set)
    for r in geography.geocode_people(spark, data_dir).where("town_geo_id is not null").collect():
        home[r["child_id"]].add(r["town_geo_id"])
    for r in sites.site_directory(spark, data_dir).where("latitude is not null and facility_code is not null").collect():
        at[r["facility_code"]] |= {t["geo_id"] for t in towns if _covers(t["geometry"], r["longitude"], r["latitude"])}
    pairs = set()
    for r in enrollment_snapshot(spark, data_dir).select("source_child_id", "facility_code").distinct().collect():
        code = None if r["facility_code"] is None else f"FC{r['facility_code']:010d}"
        pairs |= {(h, s, r["source_child_id"]) for h in home[r["source_child_id"]] or {None} for s in at[code] or {None}}
    found = plan.care_commuting_flows(spark, data_dir).collect()
    assert {(r["home_town_geo_id"], r["site_town_geo_id"]): r["children"] for r in found} == Counter(p[:2] for p in pairs)


def test_unofficial_places_get_the_town_of_most_children(spark):
    # Made-up children and towns.
    rows = [("a", "Hill Village", "1"), ("b", "Hill Village", "2"), ("b", "Hill Village", "1"), ("c", "Hill Village", "9"),
            ("d", "ALBA", "1"), ("e", "Lake", "2"), ("f", "Lake", "1"), ("g", "", "1"), ("h", None, "1"), ("i", "Sea", None), ("a", "Hill Village", "1")]
    children = spark.createDataFrame(rows, "child_id string, place string, town_geo_id string")
    towns = spark.createDataFrame([("1", "Alba"), ("2", "Beta"), ("9", "Nowhere")], "town_geo_id string, town_name string")
    found = {tuple(r) for r in access.place_towns(children, towns, "Nowhere").collect()}
    assert found == {("Hill Village", "1", "Alba", 2, 1.0, True), ("Hill Village", "2", "Beta", 1, 0.5, False),
                     ("Lake", "1", "Alba", 1, 0.5, True), ("Lake", "2", "Beta", 1, 0.5, False)}


def test_aliases_do_not_depend_on_how_towns_are_typed(spark, data_dir):
    found = plan.town_aliases(spark, data_dir)
    assert found.groupBy("place").agg(F.count_if("is_alias").alias("n")).where("n != 1").count() == 0
    assert found.where("place != trim(place) or place like '%\\\\_%'").count() == 0 < found.count()


def test_similar_codes_in_the_same_town(spark):
    roster = spark.createDataFrame([("FC1", "A"), ("FC1", "A"), ("FC12", "A"), (None, "A"), ("FC99", None), ("FC1", "B"), ("FC7", "A")],
                                   "facility_code string, site_town string")
    known = spark.createDataFrame([("FC12", "A"), ("FC12", "A"), ("FC123", "A"), ("FC12345", "A"), (None, "A"), ("FC7", "B")],
                                  "facility_code string, site_town string")
    found = sorted(map(str, map(tuple, access.similar_codes(roster, known).collect())))
    assert found == sorted(map(str, [("FC1", "A", 2, "FC12", 1), ("FC1", "A", 2, "FC123", 2), (None, "A", 1, None, None),
                                     ("FC99", None, 1, None, None), ("FC1", "B", 1, "FC7", 1)]))


def test_every_unmatched_child_is_counted_once(spark, data_dir):
    found = plan.unmatched_roster_sites(spark, data_dir).select("facility_code", "site_town", "students").distinct()
    codes = [r[0] for r in sites.site_directory(spark, data_dir).where("facility_code is not null").select("facility_code").distinct().collect()]
    rest = sites.student_roster(spark, data_dir).where(F.col("facility_code").isNull() | ~F.col("facility_code").isin(codes))
    assert (found.agg(F.sum("students")).first()[0] or 0) == rest.count()
