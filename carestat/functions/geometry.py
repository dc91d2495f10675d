"""Geometry as column expressions over ``array<array<array<struct<x,y>>>>`` (parts, rings, vertices).

Everything is built from Spark's higher-order array functions, so polygon tests run
in the JVM next to the data with no geometry library and no Python. The larger
expressions are written as SQL text and parsed once by Spark, which is much cheaper
to build than thousands of nested column objects.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

BOUNDARY_EPS = 1e-9
EDGES = "array<struct<ax:double,ay:double,bx:double,by:double>>"


def ring_signed_area_sql(ring: str) -> str:
    """Shoelace signed area of a closed ring (positive when counter-clockwise)."""
    return (f"(aggregate(sequence(0, greatest(size({ring}) - 2, 0)), 0D, "
            f"(acc, i) -> acc + ({ring}[i].x * {ring}[i + 1].y - {ring}[i + 1].x * {ring}[i].y)) / 2D)")


def polygon_area_sql(poly: str) -> str:
    """Planar area of a polygon: outer ring minus its holes, in squared coordinate units."""
    return (f"(abs({ring_signed_area_sql(f'{poly}[0]')}) - aggregate(slice({poly}, 2, greatest(size({poly}) - 1, 0)), "
            f"0D, (acc, r) -> acc + abs({ring_signed_area_sql('r')})))")


def polygon_area(polygon: str) -> Column:
    """Planar area of the polygon column named ``polygon``."""
    return F.expr(polygon_area_sql(polygon))


def largest_part(geometry: str) -> Column:
    """The part with the largest planar area; ties go to the earlier part."""
    areas = f"transform({geometry}, p -> {polygon_area_sql('p')})"
    return F.expr(f"element_at({geometry}, CAST(array_position({areas}, array_max({areas})) AS INT))")


def _edge_list_sql(ring: str) -> str:
    return (f"transform(sequence(0, greatest(size({ring}) - 2, 0)), i -> named_struct("
            f"'ax', {ring}[i].x, 'ay', {ring}[i].y, 'bx', {ring}[i + 1].x, 'by', {ring}[i + 1].y))")


def _on_edges_sql(edges: str, px: str, py: str, eps: float) -> str:
    return (
        f"exists({edges}, e -> abs((e.bx - e.ax) * ({py} - e.ay) - (e.by - e.ay) * ({px} - e.ax)) <= "
        f"{eps}D * greatest(sqrt((e.bx - e.ax) * (e.bx - e.ax) + (e.by - e.ay) * (e.by - e.ay)), 1e-300D) "
        f"AND {px} >= least(e.ax, e.bx) - {eps}D AND {px} <= greatest(e.ax, e.bx) + {eps}D "
        f"AND {py} >= least(e.ay, e.by) - {eps}D AND {py} <= greatest(e.ay, e.by) + {eps}D)"
    )


def edges(ring: str) -> Column:
    """The edges ``struct(ax, ay, bx, by)`` of a closed ring."""
    return F.expr(_edge_list_sql(ring))


# A ring seen from a grid cell. A cell's reference point lies off its centre, where no vertex is likely to be.
_ACROSS, _UP = 0.6180339887498949, 0.41421356237309515


def _reference(cx: str, cy: str, cell: float) -> tuple[str, str]:
    return f"(({cx} + {_ACROSS}D) * {cell}D)", f"(({cy} + {_UP}D) * {cell}D)"


def _slack(cell: float) -> str:
    """So far around a cell an edge still counts as its own: rounding, and the tolerance of points on an edge."""
    return f"{2 * BOUNDARY_EPS + 1e-6 * cell}D"


def _cell_range(low: str, high: str, cell: float) -> str:
    return f"sequence(floor(({low} - {_slack(cell)}) / {cell}D), floor(({high} + {_slack(cell)}) / {cell}D))"


def edge_rows(e: str, cell: float) -> Column:
    """Rows of grid cells that an edge touches."""
    return F.expr(_cell_range(f"least({e}.ay, {e}.by)", f"greatest({e}.ay, {e}.by)", cell))


def edge_cells(e: str, cy: str, cell: float) -> Column:
    """Cells of the row ``cy`` that an edge touches."""
    low = f"greatest(least({e}.ay, {e}.by), {cy} * {cell}D - {_slack(cell)})"
    high = f"least(greatest({e}.ay, {e}.by), ({cy} + 1) * {cell}D + {_slack(cell)})"
    a, b = (f"if({e}.ay = {e}.by, {e}.{end}, {_x_at(e, y)})" for end, y in (("ax", low), ("bx", high)))
    return F.expr(_cell_range(f"least({a}, {b})", f"greatest({a}, {b})", cell))


def _x_at(e: str, y: str) -> str:
    return f"(({e}.bx - {e}.ax) * ({y} - {e}.ay) / nullif({e}.by - {e}.ay, 0D) + {e}.ax)"


def _y_at(e: str, x: str) -> str:
    return f"(({e}.by - {e}.ay) * ({x} - {e}.ax) / nullif({e}.bx - {e}.ax, 0D) + {e}.ay)"


def reference_crossings(e: str, cell: float) -> Column:
    """``struct(cy, x)``: where an edge crosses the lines through the reference points of each row of cells."""
    rows = _cell_range(f"least({e}.ay, {e}.by)", f"greatest({e}.ay, {e}.by)", cell)
    y = _reference("0", "cy", cell)[1]
    return F.expr(f"transform(filter({rows}, cy -> ({e}.ay > {y}) <> ({e}.by > {y})), cy -> named_struct('cy', cy, 'x', {_x_at(e, y)}))")


def crossing_cells(crossings: str, cell: float) -> Column:
    """Cells of a row from a ring's first crossing of its line to the last."""
    return F.expr(_cell_range(f"array_min({crossings})", f"array_max({crossings})", cell))


def reference_inside(crossings: str, cx: str, cell: float) -> Column:
    """Whether a ring with these crossings holds the cell's reference point."""
    return F.expr(f"size(filter({crossings}, x -> x > {_reference(cx, '0', cell)[0]})) % 2 = 1")


def covered(rings: str, px: str, py: str, cx: str, cy: str, cell: float, eps: float = BOUNDARY_EPS) -> Column:
    """Rings of an area, as cut to the point's cell, cover it: in or on some outer ring, not strictly in its holes.

    Whether a point is inside a ring is known for the reference point, and changes with
    every edge crossed on the way: up or down to the point's height, then across. Both
    ways treat a vertex at the point's own height as below it.
    """
    rx, ry = _reference(cx, cy, cell)
    across = f"(e.ay > {py}) <> (e.by > {py}) AND ({px} < {_x_at('e', py)}) <> ({rx} < {_x_at('e', py)})"
    up = f"(e.ax > {rx}) <> (e.bx > {rx}) AND ({_y_at('e', rx)} <= {py}) <> ({_y_at('e', rx)} <= {ry})"
    inside = f"aggregate(r.edges, r.inside, (known, e) -> (known <> ({across})) <> ({up}))"
    on = _on_edges_sql("r.edges", px, py, eps)
    outer = f"exists({rings}, r -> r.ring = 0 AND r.part = p AND ({on} OR {inside}))"
    hole = f"exists({rings}, r -> r.ring > 0 AND r.part = p AND {inside} AND NOT {on})"
    return F.expr(f"exists(array_distinct({rings}.part), p -> {outer} AND NOT {hole})")


def multipolygon_wkt(geometry: str) -> Column:
    """``MULTIPOLYGON (((x y, ...), (...)), ...)`` text."""
    ring = "concat('(', array_join(transform(r, v -> concat_ws(' ', CAST(v.x AS STRING), CAST(v.y AS STRING))), ', '), ')')"
    return F.expr(
        f"concat('MULTIPOLYGON (', array_join(transform({geometry}, p -> concat('(', "
        f"array_join(transform(p, r -> {ring}), ', '), ')')), ', '), ')')"
    )


def polygon_wkt(polygon: str) -> Column:
    """``POLYGON ((x y, ...), (...))`` text of one polygon."""
    ring = "concat('(', array_join(transform(r, v -> concat_ws(' ', CAST(v.x AS STRING), CAST(v.y AS STRING))), ', '), ')')"
    return F.expr(f"concat('POLYGON (', array_join(transform({polygon}, r -> {ring}), ', '), ')')")


class LambertConic:
    """Lambert conformal conic projection (two standard parallels) on an ellipsoid.

    Defaults are the Connecticut state plane zone on GRS 1980 in metres
    (standard parallels 41°12' and 41°52', origin 40°50' N 72°45' W, false easting
    304800.6096 m, false northing 152400.3048 m). Formulas are the standard ones for
    the projection; forward and inverse are SQL expressions.
    """

    def __init__(self, lat1=41.2, lat2=41.86666666666667, lat0=40.83333333333334, lon0=-72.75,
                 false_easting=304800.6096, false_northing=152400.3048, a=6378137.0, inv_f=298.257222101):
        f = 1.0 / inv_f
        self.e = math.sqrt(2 * f - f * f)
        self.a, self.lon0 = a, math.radians(lon0)
        self.x0, self.y0 = false_easting, false_northing
        p1, p2, p0 = math.radians(lat1), math.radians(lat2), math.radians(lat0)
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        self.n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        self.F = m1 / (self.n * t1 ** self.n)
        self.rho0 = a * self.F * t0 ** self.n

    def _m(self, phi):
        return math.cos(phi) / math.sqrt(1 - (self.e * math.sin(phi)) ** 2)

    def _t(self, phi):
        es = self.e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (self.e / 2)

    def forward_sql(self, lon: str, lat: str) -> tuple[str, str]:
        """Projected (x, y) of geographic (lon, lat) in degrees."""
        e, n = repr(self.e), repr(self.n)
        phi = f"radians({lat})"
        t = (f"(tan({math.pi / 4!r}D - {phi} / 2D) / power((1D - {e}D * sin({phi})) / (1D + {e}D * sin({phi})), "
             f"{self.e / 2!r}D))")
        rho = f"({self.a * self.F!r}D * power({t}, {n}D))"
        theta = f"({n}D * (radians({lon}) - {self.lon0!r}D))"
        return f"({self.x0!r}D + {rho} * sin({theta}))", f"({self.y0 + self.rho0!r}D - {rho} * cos({theta}))"

    def inverse_sql(self, x: str, y: str, iterations: int = 6) -> tuple[str, str]:
        """Geographic (lon, lat) in degrees of projected (x, y)."""
        dx, dy = f"({x} - {self.x0!r}D)", f"({self.rho0!r}D - ({y} - {self.y0!r}D))"
        sign = 1.0 if self.n > 0 else -1.0
        rho = f"({sign!r}D * sqrt({dx} * {dx} + {dy} * {dy}))"
        theta = f"atan2({sign!r}D * {dx}, {sign!r}D * {dy})"
        t = f"power({rho} / {self.a * self.F!r}D, {1.0 / self.n!r}D)"
        phi = f"({math.pi / 2!r}D - 2D * atan({t}))"
        for _ in range(iterations):
            es = f"({self.e!r}D * sin({phi}))"
            phi = f"({math.pi / 2!r}D - 2D * atan({t} * power((1D - {es}) / (1D + {es}), {self.e / 2!r}D)))"
        lam = f"({theta} / {self.n!r}D + {self.lon0!r}D)"
        return f"degrees({lam})", f"degrees({phi})"


def polygon_wkt_of_largest(geometry: str) -> Column:
    """WKT of the largest part (by planar area) of a multi-polygon."""
    areas = f"transform({geometry}, p -> {polygon_area_sql('p')})"
    part = f"element_at({geometry}, CAST(array_position({areas}, array_max({areas})) AS INT))"
    ring = "concat('(', array_join(transform(r, v -> concat_ws(' ', CAST(v.x AS STRING), CAST(v.y AS STRING))), ', '), ')')"
    return F.expr(f"concat('POLYGON (', array_join(transform({part}, r -> {ring}), ', '), ')')")
