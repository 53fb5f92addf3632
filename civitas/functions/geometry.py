"""Polygon geometry as column expressions.

A geometry column is ``array<array<array<struct<x, y>>>>``: a list of polygons, each a list of
rings, the first ring the shell and the rest holes.  Rings are closed implicitly (a repeated
last point is allowed) and may run either way.  Everything here is a higher-order array
function evaluated on the JVM, so areas, bounding boxes and projections never leave
whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS = 6378137.0  # metres, WGS 84 semi-major axis (spherical Web Mercator)
MERCATOR_MAX = 20037508.35  # metres, half the Web Mercator world width
MERCATOR_MAX_LAT = 85.06  # degrees


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ring_signed_area(ring: Column) -> Column:
    """Signed planar area (shoelace), positive for counter-clockwise rings.

    The ring is paired with itself rotated by one vertex, which closes it implicitly; a
    repeated closing point only adds a zero-length edge.  Coordinates are taken relative to
    the first vertex, which keeps the products small and the sum accurate for projected
    coordinates in the millions.
    """
    n = F.size(ring)
    rotated = F.concat(F.slice(ring, 2, F.greatest(n - 1, F.lit(0))), F.slice(ring, 1, 1))
    first = F.try_element_at(ring, F.lit(1))
    x0, y0 = first["x"], first["y"]
    terms = F.zip_with(ring, rotated, lambda p, q: (p["x"] - x0) * (q["y"] - y0)
                       - (q["x"] - x0) * (p["y"] - y0))
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t) / 2


def polygon_area(polygon: Column) -> Column:
    """|shell| minus the |area| of each hole."""
    areas = F.transform(polygon, lambda ring: F.abs(ring_signed_area(ring)))
    shell = F.coalesce(areas[0], F.lit(0.0))
    holes = F.aggregate(F.slice(areas, 2, F.greatest(F.size(areas) - 1, F.lit(0))),
                        F.lit(0.0), lambda acc, a: acc + a)
    return shell - holes


def geometry_area(geometry: Column | str) -> Column:
    """Σ over polygons of (|shell| − Σ |hole|), in squared coordinate units."""
    g = _col(geometry)
    return F.aggregate(F.transform(g, polygon_area), F.lit(0.0), lambda acc, a: acc + a)


def n_polygons(geometry: Column | str) -> Column:
    """Number of polygons of a geometry."""
    return F.size(_col(geometry))


def n_holes(geometry: Column | str) -> Column:
    """Number of hole rings of a geometry."""
    g = _col(geometry)
    return F.aggregate(F.transform(g, lambda poly: F.greatest(F.size(poly) - 1, F.lit(0))),
                       F.lit(0), lambda acc, k: acc + k)


def points(geometry: Column | str) -> Column:
    """All vertices of a geometry as one array."""
    return F.flatten(F.flatten(_col(geometry)))


def bounding_box(geometry: Column | str) -> Column:
    """struct(min_x, min_y, max_x, max_y) of all vertices."""
    pts = points(geometry)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.struct(F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
                    F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"))


def map_points(geometry: Column | str, fx, fy) -> Column:
    """Apply ``(x, y) -> (fx(p), fy(p))`` to every vertex, keeping the nesting."""
    return F.transform(_col(geometry), lambda poly: F.transform(
        poly, lambda ring: F.transform(
            ring, lambda p: F.struct(fx(p).alias("x"), fy(p).alias("y")))))


def lonlat_to_web_mercator(geometry: Column | str) -> Column:
    """Longitude/latitude degrees to spherical Web Mercator metres, vertex by vertex:
    ``x = R·λ``, ``y = R·ln(tan(π/4 + φ/2))``."""
    def fx(p):
        return F.lit(EARTH_RADIUS) * F.radians(p["x"])

    def fy(p):
        return F.lit(EARTH_RADIUS) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(p["y"]) / 2))

    return map_points(geometry, fx, fy)


def ring_edges(ring: Column) -> Column:
    """The edges of a ring as struct(x1, y1, x2, y2), the closing one included."""
    rotated = F.concat(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 1, 1))
    return F.zip_with(ring, rotated, lambda p, q: F.struct(
        p["x"].alias("x1"), p["y"].alias("y1"), q["x"].alias("x2"), q["y"].alias("y2")))


def edge_coordinates(geometry: Column | str) -> Column:
    """The edges of all rings as one flat array: x1, y1, x2, y2 of each edge in turn."""
    edges = F.flatten(F.transform(F.flatten(_col(geometry)), ring_edges))
    return F.flatten(F.transform(edges, lambda e: F.array(e["x1"], e["y1"], e["x2"], e["y2"])))


def meets_window(geometry: Column | str, x0: float, y0: float, x1: float, y1: float) -> Column:
    """True when a geometry's region, border included and holes excluded, shares a point with the window.

    Either an edge enters the window, or the window lies whole inside or outside; then its corner
    decides.
    """
    def along(start: Column, end: Column, low: float, high: float) -> tuple[Column, Column]:
        """The part of an edge, as shares of its length, between two limits."""
        step = F.nullif(end - start, F.lit(0.0))
        inside = start.between(low, high)
        a, b = (low - start) / step, (high - start) / step
        return (F.coalesce(F.least(a, b), F.when(inside, 0.0).otherwise(2.0)),
                F.coalesce(F.greatest(a, b), F.when(inside, 1.0).otherwise(-1.0)))

    def enters(e: Column) -> Column:
        (a, b), (c, d) = along(e["x1"], e["x2"], x0, x1), along(e["y1"], e["y2"], y0, y1)
        return F.greatest(a, c, F.lit(0.0)) <= F.least(b, d, F.lit(1.0))

    def right_of_corner(e: Column) -> Column:
        x = e["x1"] + (y0 - e["y1"]) * (e["x2"] - e["x1"]) / F.nullif(e["y2"] - e["y1"], F.lit(0.0))
        return ((e["y1"] > y0) != (e["y2"] > y0)) & (x > x0)

    def polygon_meets(polygon: Column) -> Column:
        edges = F.flatten(F.transform(polygon, ring_edges))
        return F.exists(edges, enters) | (F.size(F.filter(edges, right_of_corner)) % 2 == 1)

    return F.coalesce(F.exists(_col(geometry), polygon_meets), F.lit(False))


def curve_position(box: Column, bounds: tuple[float, float, float, float], bits: int = 20) -> Column:
    """Place of a box's centre on a curve that keeps neighbours together (Z-order within ``bounds``)."""
    def scaled(low: Column, high: Column, start: float, end: float) -> Column:
        at = ((low + high) / 2 - start) / (end - start) * (1 << bits)
        return F.greatest(F.lit(0), F.least(F.lit((1 << bits) - 1), F.floor(at))).cast("long")

    x = scaled(box["min_x"], box["max_x"], bounds[0], bounds[2])
    y = scaled(box["min_y"], box["max_y"], bounds[1], bounds[3])
    place = F.lit(0).cast("long")
    for k in range(bits):
        place = place.bitwiseOR(F.shiftleft(x.bitwiseAND(F.lit(1 << k)), k)).bitwiseOR(
            F.shiftleft(y.bitwiseAND(F.lit(1 << k)), k + 1))
    return place


# ---------------------------------------------------------------------------------------
# Ring checks
# ---------------------------------------------------------------------------------------

def rings(geometry: Column | str) -> Column:
    """All rings of a geometry."""
    return F.flatten(_col(geometry))


def shells(geometry: Column | str) -> Column:
    """The shell ring of every polygon."""
    return F.transform(_col(geometry), lambda poly: poly[0])


def any_ring_open(geometry: Column | str) -> Column:
    """True when a ring's last point differs from its first."""
    return F.exists(rings(geometry), lambda r: (F.size(r) > 0) & ~(
        (r[0]["x"] == F.element_at(r, -1)["x"]) & (r[0]["y"] == F.element_at(r, -1)["y"])))


def any_ring_degenerate(geometry: Column | str) -> Column:
    """True when a ring has fewer than three distinct points or no area."""
    return F.exists(rings(geometry), lambda r: (F.size(F.array_distinct(r)) < 3)
                    | (ring_signed_area(r) == 0))


def any_shell_clockwise(geometry: Column | str) -> Column:
    """True when a shell has negative signed area."""
    return F.exists(shells(geometry), lambda r: ring_signed_area(r) < 0)


def any_point_outside(geometry: Column | str, max_abs_x: float, max_abs_y: float) -> Column:
    """True when a vertex lies outside the given coordinate range."""
    return F.exists(points(geometry), lambda p: (F.abs(p["x"]) > max_abs_x)
                    | (F.abs(p["y"]) > max_abs_y))
