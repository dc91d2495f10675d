"""Spatial operators: geocoder answers to points, point-in-polygon assignment, largest parts,
projected centroids and boundary tables.

Point-in-polygon runs as a grid-cell equi join: each area is listed under the grid
cells it reaches into with the piece of its border there, each point under its one
cell, and only pairs that share a cell go through the exact test. The work is proportional to points times
areas per cell, never points times all areas, and Spark is free to pick a
broadcast or a sort-merge join for the cell table at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.functions import geometry as geo

DEFAULT_CELL = 0.01  # grid cell size in coordinate units (degrees for SRID 4269)
LEVELS = ["town", "senate", "house", "block_group"]
UNDEFINED_AREA = "County subdivisions not defined"


def parse_point(location: str = "match_location"):
    """(lon, lat) doubles from ``x,y`` text; both null when missing or not two numbers."""
    parts = F.split(F.col(location), ",")
    lon = F.when(F.size(parts) == 2, F.trim(parts[0]).try_cast("double"))
    lat = F.when(F.size(parts) == 2, F.trim(parts[1]).try_cast("double"))
    ok = lon.isNotNull() & lat.isNotNull()
    return F.when(ok, lon).alias("lon"), F.when(ok, lat).alias("lat")


def usable_answer():
    """Whether the geocoder found the address, with a readable point."""
    return F.col("range_match_indicator").isin("Match", "Tie") & parse_point()[0].isNotNull()


def area_cells(areas: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """``cx, cy, level, geo_id, rings``: areas listed under every grid cell they reach into.

    Each edge goes to the cells it passes through, so a cell holds only its own piece
    of a border, however long the border is. What lies beyond is one bit per ring:
    whether the cell's reference point is inside. It comes from where the ring crosses
    the line through the reference points of a row of cells. A cell that no edge passes
    is wholly inside or outside a ring; it is listed if it is inside.

    Repeated rows of an area count once. Areas without geometry have no cells.
    """
    ring = ["level", "geo_id", "shape", "part", "ring"]
    edges = (
        areas.select("level", "geo_id", "geometry").distinct()
        .select("level", "geo_id", F.xxhash64("geometry").alias("shape"), F.posexplode("geometry").alias("part", "rings"))
        .select("level", "geo_id", "shape", "part", F.posexplode("rings").alias("ring", "points"))
        .where("size(points) > 1").select(*ring, F.explode(geo.edges("points")).alias("e"))
    )
    passed = edges.select(*ring, "e", F.explode(geo.edge_rows("e", cell)).alias("cy")).select(
        *ring, "e", "cy", F.explode(geo.edge_cells("e", "cy", cell)).alias("cx")
    ).groupBy(*ring, "cy", "cx").agg(F.collect_list("e").alias("edges"))
    lines = edges.select(*ring, F.explode(geo.reference_crossings("e", cell)).alias("c")).groupBy(
        *ring, F.col("c.cy").alias("cy")
    ).agg(F.collect_list("c.x").alias("crossings"))
    crossed = passed.join(lines, [*ring, "cy"], "left").select(
        *ring, "cx", "cy", F.coalesce(geo.reference_inside("crossings", "cx", cell), F.lit(False)).alias("inside"), "edges"
    )
    within = lines.select("*", F.explode(geo.crossing_cells("crossings", cell)).alias("cx")).where(
        geo.reference_inside("crossings", "cx", cell)
    ).join(passed, [*ring, "cy", "cx"], "left_anti").select(
        *ring, "cx", "cy", F.lit(True).alias("inside"), F.array().cast(geo.EDGES).alias("edges")
    )
    return crossed.unionByName(within).groupBy("cx", "cy", "level", "geo_id", "shape").agg(
        F.collect_list(F.struct("part", "ring", "inside", "edges")).alias("rings")
    ).drop("shape")


def locate_in_cells(points: DataFrame, cells: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """``(lon, lat, level, geo_id)`` for every area that covers each distinct point; ``cells`` from ``area_cells``.

    A point on a shared border is covered by every area it touches, so it can get
    several rows for one level.
    """
    pts = points.select("lon", "lat").where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).distinct()
    pts = pts.withColumn("cx", F.floor(F.col("lon") / cell)).withColumn("cy", F.floor(F.col("lat") / cell))
    return pts.join(cells, ["cx", "cy"]).where(geo.covered("rings", "lon", "lat", "cx", "cy", cell)).select(
        "lon", "lat", "level", "geo_id"
    )


def locate_points(points: DataFrame, areas: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """``(lon, lat, level, geo_id)`` for every area that covers each distinct point; see ``locate_in_cells``."""
    return locate_in_cells(points, area_cells(areas, cell), cell)


def active_children(child_record: DataFrame, household: DataFrame) -> DataFrame:
    """Non-deleted children left-joined to their family; children of a deleted family are dropped.

    The join merges, so that no task holds all families, however small their file is.
    """
    fam = household.select(
        F.col("id").alias("familyId"), F.col("deletedDate").alias("family_deleted"), "streetAddress", "town", "state",
        "zipCode",
    )
    return (
        child_record.where(F.col("deletedDate").isNull())
        .select(F.col("id").alias("child_id"), "familyId")
        .join(fam.hint("merge"), "familyId", "left")
        .where(F.col("family_deleted").isNull())
        .drop("family_deleted")
    )


def assign_areas(responses: DataFrame, children: DataFrame, areas: DataFrame, cell: float = DEFAULT_CELL,
                 cells: DataFrame | None = None) -> DataFrame:
    """Distinct ``child_id`` and the four area ids of each geocoder answer of an active child.

    For ``No_Match`` answers the town comes from the family's town name instead,
    never from the undefined area. Jobs that call this repeatedly pass the areas'
    ``cells``, worked out once.
    """
    answers = responses.distinct().select("child_id", "range_match_indicator", *parse_point())
    answers = answers.join(children.select("child_id", F.col("town").alias("family_town")).hint("merge"), "child_id")
    # Points are located straight from the stored answers, so the answer-side joins run once.
    points = responses.select(*parse_point())
    found = locate_in_cells(points, area_cells(areas, cell) if cells is None else cells, cell).groupBy("lon", "lat").agg(
        *[F.collect_set(F.when(F.col("level") == lv, F.col("geo_id"))).alias(lv) for lv in LEVELS]
    )
    # Answers without a point would all meet under one key, so they skip the join.
    out = answers.where("lon is not null").join(found, ["lon", "lat"], "left").unionByName(
        answers.where("lon is null"), allowMissingColumns=True
    )
    for level in LEVELS:
        out = out.select("*", F.explode_outer(F.col(level)).alias(f"{level}_geo_id")).drop(level)
    towns = areas.where((F.col("level") == "town") & (F.col("name") != UNDEFINED_AREA)).select(
        F.lower(F.col("name")).alias("town_key"), F.col("geo_id").alias("fallback_town")
    )
    unmatched = F.col("range_match_indicator") == "No_Match"
    by_name = out.where(unmatched).withColumn("town_key", F.lower(F.trim("family_town"))).join(towns, "town_key", "left")
    return by_name.withColumn("town_geo_id", F.col("fallback_town")).select("child_id", *[f"{lv}_geo_id" for lv in LEVELS]).unionByName(
        out.where(~F.coalesce(unmatched, F.lit(False))).select("child_id", *[f"{lv}_geo_id" for lv in LEVELS])
    ).distinct()


def geocode_backlog(responses: DataFrame, children: DataFrame) -> DataFrame:
    """Active children without a usable answer (Match or Tie with a parsable point), with attempt counts."""
    per_child = responses.groupBy("child_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(usable_answer()).alias("usable"),
    )
    return (
        children.select("child_id").join(per_child, "child_id", "left")
        .where(~F.coalesce(F.col("usable"), F.lit(False)))
        .select("child_id", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))
    )


def largest_polygon(areas: DataFrame) -> DataFrame:
    """Each boundary reduced to its largest part, with the original part count."""
    return areas.select(
        "level", "geo_id", "name", geo.largest_part("geometry").alias("geometry"),
        F.size("geometry").cast("int").alias("part_count"),
    )


def with_centroid(areas: DataFrame, projection: geo.LambertConic | None = None) -> DataFrame:
    """Adds the area-weighted centroid of all parts, computed in a conformal conic projection.

    ``lat`` and ``long`` are in the geographic system of the input. Every vertex is
    projected, each ring contributes its shoelace area and first moments (outer
    rings positive, holes negative, whatever their orientation), and the centroid
    of the sums is projected back.
    """
    proj = projection or geo.LambertConic()
    fx, fy = proj.forward_sql("v.x", "v.y")
    projected = f"transform(geometry, p -> transform(p, r -> transform(r, v -> named_struct('x', {fx}, 'y', {fy}))))"
    term = "(r[i].x * r[i + 1].y - r[i + 1].x * r[i].y)"
    edges = "sequence(0, greatest(size(r) - 2, 0))"
    ring_moments = (
        f"named_struct('a', aggregate({edges}, 0D, (s, i) -> s + {term}) / 2D, "
        f"'mx', aggregate({edges}, 0D, (s, i) -> s + {term} * (r[i].x + r[i + 1].x)) / 6D, "
        f"'my', aggregate({edges}, 0D, (s, i) -> s + {term} * (r[i].y + r[i + 1].y)) / 6D)"
    )
    signed = ("transform(p, (r, k) -> named_struct('m', " + ring_moments + ", 's', CASE WHEN k = 0 THEN 1D ELSE -1D END))")
    rings = f"flatten(transform(proj, p -> {signed}))"
    norm = "m.s * CASE WHEN m.m.a < 0 THEN -1D ELSE 1D END"
    total = (
        f"aggregate({rings}, named_struct('a', 0D, 'mx', 0D, 'my', 0D), (acc, m) -> named_struct("
        f"'a', acc.a + {norm} * m.m.a, 'mx', acc.mx + {norm} * m.m.mx, 'my', acc.my + {norm} * m.m.my))"
    )
    lon, lat = proj.inverse_sql("(m.mx / m.a)", "(m.my / m.a)")
    return areas.withColumn("proj", F.expr(projected)).withColumn("m", F.expr(total)).withColumns(
        {"lat": F.expr(lat), "long": F.expr(lon)}).drop("proj", "m")


def projected_centroid(areas: DataFrame, projection: geo.LambertConic | None = None) -> DataFrame:
    """``lat`` and ``long`` of the projected centroid of every area."""
    return with_centroid(areas, projection).select("level", "geo_id", "name", "lat", "long")


def boundary_layer_tables(areas: DataFrame, roster: DataFrame, projection: geo.LambertConic | None = None) -> DataFrame:
    """One geometry table row per area: ids, centroid, largest part as WKT, SRID and legislators.

    ``legislators`` lists name and party of everyone who holds the district's seat, by
    name; it is empty for vacant seats and for other levels.
    """
    from carestat.operators.legislators import district_roster

    person = F.struct(F.col("legislator_name").alias("name"), F.col("legislator_party").alias("party"))
    districts = areas.select("level", "geo_id", "state_id", "senate_district_id", "house_district_id")
    seats = district_roster(districts, roster, "senate").unionByName(district_roster(districts, roster, "house"))
    holders = seats.where(F.col("legislator_name").isNotNull()).groupBy("level", "geo_id").agg(
        F.array_sort(F.collect_list(person)).alias("legislators"))
    shapes = with_centroid(areas, projection).withColumn("geometry_wkt", geo.polygon_wkt_of_largest("geometry"))
    return shapes.drop("geometry").join(holders, ["level", "geo_id"], "left").withColumn(
        "legislators", F.coalesce("legislators", F.array().cast(holders.schema["legislators"].dataType)))


def write_geometry_tables(tables: DataFrame, out_dir: str) -> None:
    """Write one geometry table per level (partition ``level``), replacing the levels written."""
    from carestat.sources.sinks import write_partitions

    write_partitions(tables, out_dir, "level")
