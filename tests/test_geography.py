"""Area assignment and boundary operators against brute-force Python geometry."""

import math
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carestat.functions import geometry as geo
from carestat.operators import spatial
from carestat.plans import geography as plan
from carestat.sources import keyed
from carestat.sources.tables import SCHEMAS
from tests.compare import assert_same_rows
from tests.conftest import SF_TINY


@pytest.mark.parametrize("job,sql", [(plan.geocode_batches, plan.GEOCODE_BATCHES_SQL),
                                     (plan.geocode_backlog, plan.GEOCODE_BACKLOG_SQL)],
                         ids=["geocode_batches", "geocode_backlog"])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_same_rows(job(spark, data_dir), duck.execute(sql))


def _on_seg(px, py, a, b, eps=1e-9):
    dx, dy = b["x"] - a["x"], b["y"] - a["y"]
    cross = dx * (py - a["y"]) - dy * (px - a["x"])
    return (abs(cross) <= eps * max((dx * dx + dy * dy) ** 0.5, 1e-300)
            and min(a["x"], b["x"]) - eps <= px <= max(a["x"], b["x"]) + eps
            and min(a["y"], b["y"]) - eps <= py <= max(a["y"], b["y"]) + eps)


def _inside(px, py, ring):
    c = 0
    for a, b in zip(ring, ring[1:]):
        if (a["y"] > py) != (b["y"] > py) and px < (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"]:
            c += 1
    return c % 2 == 1


def _on(px, py, ring):
    return any(_on_seg(px, py, a, b) for a, b in zip(ring, ring[1:]))


def _covers(geom, px, py):
    for part in geom:
        if (_on(px, py, part[0]) or _inside(px, py, part[0])) and not any(
                _inside(px, py, h) and not _on(px, py, h) for h in part[1:]):
            return True
    return False


def test_geocode_people_equals_brute_force(spark):
    def read(name):
        return pq.read_table(os.path.join(SF_TINY, f"{name}.parquet")).to_pylist()

    kids, fams, resp, areas = read("child_record"), read("household"), read("geocode_response"), read("area_boundary")
    fam = {f["id"]: f for f in fams}
    active = {}
    for k in kids:
        f = fam.get(k["familyId"])
        if k["deletedDate"] is None and (f is None or f["deletedDate"] is None):
            active[k["id"]] = f["town"] if f else None
    want = set()
    for r in {tuple(sorted(x.items())) for x in resp}:
        r = dict(r)
        if r["child_id"] not in active:
            continue
        pt = None
        parts = (r["match_location"] or "").split(",")
        try:
            if len(parts) == 2:
                pt = (float(parts[0]), float(parts[1]))
        except ValueError:
            pt = None
        ids = {}
        for lv in spatial.LEVELS:
            hits = [a["geo_id"] for a in areas if a["level"] == lv and pt and _covers(a["geometry"], *pt)]
            ids[lv] = hits or [None]
        if r["range_match_indicator"] == "No_Match":
            town = (active[r["child_id"]] or "").strip().lower() if active[r["child_id"]] is not None else None
            ids["town"] = [a["geo_id"] for a in areas if a["level"] == "town" and a["name"] != spatial.UNDEFINED_AREA
                           and town is not None and a["name"].lower() == town] or [None]
        for t in ids["town"]:
            for s in ids["senate"]:
                for h in ids["house"]:
                    for b in ids["block_group"]:
                        want.add((r["child_id"], t, s, h, b))
    got = {tuple(r) for r in plan.geocode_people(spark, SF_TINY).collect()}
    assert got == want


def test_border_hole_and_island(spark):
    # Made-up shapes: unit square with a hole, an island part, and points on edges and inside the hole.
    sq = [{"x": 0.0, "y": 0.0}, {"x": 4.0, "y": 0.0}, {"x": 4.0, "y": 4.0}, {"x": 0.0, "y": 4.0}, {"x": 0.0, "y": 0.0}]
    hole = [{"x": 1.0, "y": 1.0}, {"x": 2.0, "y": 1.0}, {"x": 2.0, "y": 2.0}, {"x": 1.0, "y": 2.0}, {"x": 1.0, "y": 1.0}]
    island = [{"x": 10.0, "y": 10.0}, {"x": 11.0, "y": 10.0}, {"x": 11.0, "y": 11.0}, {"x": 10.0, "y": 10.0}]
    areas = spark.createDataFrame([("town", "A", "A", [[sq, hole], [island]])],
                                  "level string, geo_id string, name string, geometry array<array<array<struct<x:double,y:double>>>>")
    pts = [(0.0, 2.0, True), (1.5, 1.5, False), (1.0, 1.5, True), (10.5, 10.2, True), (5.0, 5.0, False), (3.0, 3.0, True)]
    df = spark.createDataFrame([(x, y) for x, y, _ in pts], "lon double, lat double")
    got = {(r.lon, r.lat) for r in spatial.locate_points(df, areas, cell=0.7).collect()}
    assert got == {(x, y) for x, y, inside in pts if inside}


def test_largest_polygon_and_area(spark, data_dir):
    rows = pq.read_table(os.path.join(data_dir, "area_boundary.parquet")).to_pylist()

    def ring_area(r):
        return abs(sum(a["x"] * b["y"] - b["x"] * a["y"] for a, b in zip(r, r[1:]))) / 2

    want = {}
    for r in rows:
        areas = [ring_area(p[0]) - sum(ring_area(h) for h in p[1:]) for p in r["geometry"]]
        want[(r["level"], r["geo_id"])] = (len(r["geometry"]), r["geometry"][areas.index(max(areas))])
    got = {(r.level, r.geo_id): (r.part_count, [[x.asDict() for x in ring] for ring in r.geometry])
           for r in plan.largest_polygon(spark, data_dir).collect()}
    assert got == want


def test_projection_round_trip(spark):
    proj = geo.LambertConic()
    df = spark.createDataFrame([(-72.75, 40.8333333333), (-73.5, 41.9), (-71.8, 41.3)], "lon double, lat double")
    x, y = proj.forward_sql("lon", "lat")
    back = df.select(F.expr(x).alias("x"), F.expr(y).alias("y"), "lon", "lat")
    lon2, lat2 = proj.inverse_sql("x", "y")
    for r in back.select("lon", "lat", "x", "y", F.expr(lon2).alias("lon2"), F.expr(lat2).alias("lat2")).collect():
        assert abs(r.lon - r.lon2) < 1e-9 and abs(r.lat - r.lat2) < 1e-9
    origin = back.collect()[0]
    assert abs(origin.x - 304800.6096) < 0.01 and abs(origin.y - 152400.3048) < 0.01


def test_centroid_of_square_with_hole(spark):
    # Made-up geometry: a square ring with a corner hole; its centroid must move away from the hole.
    s = [{"x": -72.0, "y": 41.0}, {"x": -71.9, "y": 41.0}, {"x": -71.9, "y": 41.1}, {"x": -72.0, "y": 41.1},
         {"x": -72.0, "y": 41.0}]
    h = [{"x": -72.0, "y": 41.0}, {"x": -71.95, "y": 41.0}, {"x": -71.95, "y": 41.05}, {"x": -72.0, "y": 41.05},
         {"x": -72.0, "y": 41.0}]
    areas = spark.createDataFrame([("town", "A", "A", [[s]]), ("town", "B", "B", [[s, h]])],
                                  "level string, geo_id string, name string, geometry array<array<array<struct<x:double,y:double>>>>")
    got = {r.geo_id: (r.lat, r.long) for r in spatial.projected_centroid(areas).collect()}
    assert abs(got["A"][0] - 41.05) < 1e-3 and abs(got["A"][1] + 71.95) < 1e-3
    assert got["B"][0] > got["A"][0] and got["B"][1] > got["A"][1]


def test_town_age_counts_add_up_to_town_counts(spark, data_dir):
    by_age = plan.enrollment_by_town_age_month(spark, data_dir)
    towns = {(r.reporting_period, r.town_geo_id): r.children for r in plan.children_per_town_month(spark, data_dir).collect()}
    sums = {}
    for r in by_age.collect():
        sums[(r.reporting_period, r.town_geo_id)] = sums.get((r.reporting_period, r.town_geo_id), 0) + r.children
    assert set(sums) == set(towns)
    assert all(sums[k] >= towns[k] for k in towns)


def test_stored_answers_keep_the_newest_per_child(spark, tmp_path):
    # Made-up geocoder answers in three batches; the second comes a second time, after the third.
    batches = {
        "a": [("a", "No_Match", None), ("a", "No_Match", None), ("b", "Match", "-79.1,33.2"), ("c", "Match", "-79,33")],
        "b": [("a", "Match", "-79.0,33.3"), ("a", "No_Match", None)],
        "c": [("b", "No_Match", None), ("d", "Tie", "bad")],
    }
    store = str(tmp_path / "store")
    schema = SCHEMAS["geocode_response"]
    for name, rows in batches.items():
        data = [{"child_id": i, "range_match_indicator": m, "match_location": at} for i, m, at in rows]
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / name / "geocode_response.parquet"))
    for name, day in (("a", 1), ("b", 2), ("c", 3), ("b", 2), ("c", 3)):
        plan.run_geocode_answers(spark, str(tmp_path / name), store, f"2020-01-0{day}")
    got = {r["child_id"]: (r["match_location"], r["usable"], r["answered_at"].day) for r in spark.read.parquet(store).collect()}
    assert got == {"a": ("-79.0,33.3", True, 2), "b": (None, False, 3), "c": ("-79,33", True, 1), "d": ("bad", False, 3)}
    assert spark.read.parquet(store).count() == 4


def test_upsert_rewrites_only_the_partitions_of_its_keys(spark, tmp_path):
    store = str(tmp_path / "store")
    keyed.upsert(spark.range(1000).selectExpr("id", "0 AS version"), store, ["id"], ["version"])
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(store) for f in names if f.endswith(".parquet")}
    before = files()
    keyed.upsert(spark.createDataFrame([(5, 1), (7, 1), (2000, 1)], "id long, version int"), store, ["id"], ["version"])
    assert len(before - files()) <= 3
    rows = keyed.read_keyed(spark, store, "id long, version int")
    assert rows.count() == 1001 and {r["id"] for r in rows.where("version = 1").collect()} == {5, 7, 2000}


def test_approximate_children_close_to_exact(spark, data_dir):
    exact = {(r.reporting_period, r.town_geo_id): r.children for r in plan.children_per_town_month(spark, data_dir).collect()}
    approx = {(r.reporting_period, r.town_geo_id): r.children_approx
              for r in plan.approx_children_by_town_month(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    close = sum(1 for k, v in exact.items() if (v <= 100 and approx[k] == v) or (v > 100 and abs(approx[k] - v) <= 0.05 * v))
    assert close >= 0.95 * len(exact)


def test_points_on_borders_along_grid_lines_belong_to_both_areas(spark):
    from carestat.operators.spatial import locate_points

    cuts = [0.3, 0.35, 0.41, 0.69, 0.7, 0.75]
    square = lambda a, b: [[[(a, 0.0), (b, 0.0), (b, 0.2), (a, 0.2), (a, 0.0)]]]
    areas = spark.createDataFrame(
        [("town", str(k), square(a, b)) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))],
        "level string, geo_id string, geometry array<array<array<struct<x:double,y:double>>>>")
    points = spark.createDataFrame([(x, 0.105) for x in cuts[1:-1]], "lon double, lat double")
    found = {(r["lon"], r["geo_id"]) for r in locate_points(points, areas).collect()}
    assert found == {(x, str(k + i)) for k, x in enumerate(cuts[1:-1]) for i in (0, 1)}


def test_random_shapes_equal_brute_force(spark):
    """Jagged rings with holes on a coarse lattice: many points lie on borders, vertices and in line with edges."""
    pick = random.Random(11)

    def ring(cx, cy, radius, corners):
        turns = sorted(pick.random() for _ in range(corners))
        reach = [radius * pick.uniform(0.4, 1) for _ in turns]
        pts = [(round(cx + r * math.cos(2 * math.pi * t), 1), round(cy + r * math.sin(2 * math.pi * t), 1)) for t, r in zip(turns, reach)]
        return [{"x": x, "y": y} for x, y in [*pts, pts[0]]]

    shapes = [
        [[ring(0.0, 0.0, 3.0, 14), ring(0.0, 0.0, 0.8, 5)], [ring(5.0, 1.0, 1.0, 4)]] if i % 2 else [[ring(0.5, -0.5, 4.0, 40)]]
        for i in range(8)
    ]
    rows = [("town", str(i), shape) for i, shape in enumerate(shapes)]
    areas = spark.createDataFrame(rows + rows[:2] + [("town", "none", None), ("town", "empty", [[]])],
                                  "level string, geo_id string, geometry array<array<array<struct<x:double,y:double>>>>")
    points = [(x / 20, y / 20) for x in range(-90, 130, 3) for y in range(-90, 80, 2)]
    found = spatial.locate_points(spark.createDataFrame(points, "lon double, lat double"), areas, cell=0.7).collect()
    got = {(r["lon"], r["lat"], r["geo_id"]) for r in found}
    assert len(got) == len(found)
    assert got == {(x, y, str(i)) for x, y in points for i, shape in enumerate(shapes) if _covers(shape, x, y)}


def test_cells_hold_only_their_piece_of_a_border(spark):
    circle = [{"x": math.cos(2 * math.pi * i / 2000), "y": math.sin(2 * math.pi * i / 2000)} for i in range(2000)]
    areas = spark.createDataFrame([("town", "A", [[[*circle, circle[0]]]])],
                                  "level string, geo_id string, geometry array<array<array<struct<x:double,y:double>>>>")
    sizes = spatial.area_cells(areas, cell=0.1).selectExpr("aggregate(rings, 0, (n, r) -> n + size(r.edges)) AS n")
    assert sizes.agg(F.max("n")).first()[0] < 60
