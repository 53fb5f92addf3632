"""Cutting, measuring and overlaying shapes against independent computations."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import Row

from civitas.functions.geometry import geometry_area, lonlat_to_web_mercator
from civitas.operators import spatial
from civitas.operators.spatial import overlay_pairs, union_overlay
from civitas.sources.tables import GEOMETRY


def _g(*polys):
    """Edges (x1, y1, x2, y2) of polygons given as lists of rings of (x, y)."""
    return np.array([(*ring[k], *ring[(k + 1) % len(ring)]) for poly in polys for ring in poly
                     for k in range(len(ring))], float)


def pair_overlap(a, b, size=1000.0):
    """(intersects, overlap area) over all cells that two shapes share."""
    cells = {(x, y): (e, left) for x, y, e, left, _ in spatial.cut(a, size)}
    found = [spatial.overlap(cells[x, y], (e, left), size) for x, y, e, left, _ in spatial.cut(b, size)
             if (x, y) in cells]
    return any(f[0] for f in found), sum(f[1] for f in found)


def _square(x0, y0, x1, y1, clockwise=False):
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]
    return ring[::-1] if clockwise else ring


def _both(a, b):
    return [pair_overlap(*pair, size) for pair in ((a, b), (b, a)) for size in (1000.0, 1.0, 0.7)]


@pytest.mark.parametrize("a,b,expected", [
    (_g([_square(0, 0, 2, 2)]), _g([_square(1, 1, 3, 3)]), (True, 1.0)),
    (_g([_square(0, 0, 1, 1)]), _g([_square(1, 0, 2, 1)]), (True, 0.0)),      # shared edge
    (_g([_square(0, 0, 1, 1)]), _g([_square(1, 1, 2, 2, True)]), (True, 0.0)),  # corner
    (_g([_square(0, 0, 1, 1)]), _g([_square(3, 3, 4, 4)]), (False, 0.0)),
    (_g([_square(0, 0, 10, 10)]), _g([_square(2, 2, 3, 3)]), (True, 1.0)),    # contained
    (_g([_square(0, 0, 10, 10), _square(2, 2, 8, 8)]), _g([_square(3, 3, 4, 4)]), (False, 0.0)),
    (_g([_square(0, 0, 10, 10), _square(2, 2, 8, 8)]), _g([_square(1, 1, 3, 3)]), (True, 3.0)),
    (_g([_square(0, 0, 2, 2)]), _g([_square(0, 0, 2, 2, True)]), (True, 4.0)),  # same shape
    (_g([[(0, 0), (4, 0), (4, 1), (1, 1), (1, 4), (0, 4)]]), _g([_square(0, 0, 2, 2)]),
     (True, 3.0)),                                                              # concave
    (_g([_square(0, 0, 2, 2) + [(0, 0)]]), _g([_square(1, 1, 3, 3)]), (True, 1.0)),
    (_g([_square(0, 0, 2, 2)]), _g([[(1, 1), (1, 1), (1, 1)]]), (True, 0.0)),  # point shape
    (_g([_square(0, 0, 1, 1)], [_square(5, 5, 6, 6)]), _g([_square(0.5, 0, 5.5, 6)]),
     (True, 1.0)),                                                              # multipart
])
def test_known_overlaps(a, b, expected):
    for got in _both(a, b):
        assert got[0] == expected[0]
        assert got[1] == pytest.approx(expected[1], abs=1e-9)


def _convex(rng, cx, cy, r, n):
    angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(n))
    return [(cx + r * math.cos(t), cy + r * math.sin(t)) for t in angles]


def _clip(subject, clip):
    """Sutherland-Hodgman clipping of a polygon by a convex counter-clockwise polygon."""
    def inside(p, a, b):
        return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]) >= 0

    def cut(p, q, a, b):
        dx, dy = q[0] - p[0], q[1] - p[1]
        ex, ey = b[0] - a[0], b[1] - a[1]
        t = (ex * (p[1] - a[1]) - ey * (p[0] - a[0])) / (ey * dx - ex * dy)
        return (p[0] + t * dx, p[1] + t * dy)

    out = subject
    for i in range(len(clip)):
        a, b = clip[i], clip[(i + 1) % len(clip)]
        src, out = out, []
        for j in range(len(src)):
            p, q = src[j], src[(j + 1) % len(src)]
            if inside(q, a, b):
                if not inside(p, a, b):
                    out.append(cut(p, q, a, b))
                out.append(q)
            elif inside(p, a, b):
                out.append(cut(p, q, a, b))
        if not out:
            break
    return out


def _area(ring):
    return 0.5 * abs(sum(ring[i][0] * ring[(i + 1) % len(ring)][1]
                         - ring[(i + 1) % len(ring)][0] * ring[i][1] for i in range(len(ring))))


def test_random_convex_pairs_match_clipping():
    rng = random.Random(7)
    for _ in range(300):
        a = _convex(rng, rng.uniform(-5, 5), rng.uniform(-5, 5), rng.uniform(1, 6), rng.randint(3, 9))
        b = _convex(rng, rng.uniform(-5, 5), rng.uniform(-5, 5), rng.uniform(1, 6), rng.randint(3, 9))
        expected = _area(_clip(a, b)) if len(_clip(a, b)) >= 3 else 0.0
        got = [pair_overlap(_g([a]), _g([b[::-1]]), size)[1] for size in (100.0, 2.5)]
        assert got == pytest.approx([expected] * 2, rel=1e-9, abs=1e-9)


def test_far_from_origin_keeps_precision():
    # Web Mercator coordinates are in the millions; a shared edge must still be a touch only.
    x0, y0 = -13_200_000.123, 4_300_000.456
    a = _g([_square(x0, y0, x0 + 1000, y0 + 1000)])
    b = _g([_square(x0 + 1000, y0, x0 + 2000, y0 + 700)])
    for size in (20_000.0, 300.0):
        met, area = pair_overlap(a, b, size)
        assert met and area <= spatial.AREA_EPS


def test_overlay_of_a_tiling_conserves_area(spark):
    """A feature cut by zones that tile the plane keeps its area, whatever the grid size."""
    zones = [Row(zone=i * 10 + j, geometry=[[[{"x": float(i * 10), "y": float(j * 10)},
                                              {"x": float(i * 10 + 10), "y": float(j * 10)},
                                              {"x": float(i * 10 + 10), "y": float(j * 10 + 10)},
                                              {"x": float(i * 10), "y": float(j * 10 + 10)}]]])
             for i in range(4) for j in range(4)]
    rng = random.Random(3)
    feats = []
    for k in range(20):
        ring = _convex(rng, rng.uniform(10, 30), rng.uniform(10, 30), rng.uniform(1, 9), 7)
        feats.append(Row(fid=k, geometry=[[[{"x": x, "y": y} for x, y in ring]]]))
    zdf = spark.createDataFrame(zones, f"zone long, geometry {GEOMETRY.simpleString()}")
    fdf = spark.createDataFrame(feats, f"fid long, geometry {GEOMETRY.simpleString()}")
    areas = {r.fid: r.a for r in fdf.select("fid", geometry_area("geometry").alias("a")).collect()}
    for cell in (3.0, 10.0, 50.0):
        pieces = overlay_pairs(zdf, "zone", fdf, "fid", cell).groupBy("fid").sum("overlap_area")
        got = {r[0]: r[1] for r in pieces.collect()}
        assert set(got) == set(areas)
        for fid, a in areas.items():
            assert got[fid] == pytest.approx(a, rel=1e-9)


def _frame(spark, shapes, name="id"):
    return spark.createDataFrame(
        [(k, [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in poly] for poly in g])
         for k, g in shapes.items()], f"{name} long, geometry {GEOMETRY.simpleString()}")


def test_pairs_are_complete_and_carry_no_whole_shape(spark):
    rng = random.Random(11)
    boxes = {k: (x, y, x + s, y + s) for k in range(60) for x, y, s in [
        (rng.uniform(0, 100), rng.uniform(0, 100), rng.uniform(0.5, 30))]}
    df = _frame(spark, {k: [[_square(*b)]] for k, b in boxes.items()})
    got = overlay_pairs(df, "id", df.withColumnRenamed("id", "id2"), "id2", 7.0).filter("intersects").collect()
    assert {(r.id, r.id2): round(r.overlap_area, 6) for r in got} == {
        (i, j): round(w * h, 6) for i, a in boxes.items() for j, b in boxes.items()
        if (w := min(a[2], b[2]) - max(a[0], b[0])) >= 0 and (h := min(a[3], b[3]) - max(a[1], b[1])) >= 0}
    pieces = spatial.grid_pieces(df, "id", 7.0).collect()
    assert max(len(r.edges) for r in pieces) <= 16 and len(pieces) > len(boxes)


@pytest.mark.parametrize("crowd", [2, 1000])
def test_union_counts_ground_once(spark, monkeypatch, crowd):
    """Squares on whole coordinates, counted field by field; crowded cells are quartered."""
    monkeypatch.setattr(spatial, "CROWD", crowd)
    rng = random.Random(5)
    boxes = [(x, y, x + rng.randint(0, 9), y + rng.randint(1, 9)) for x, y in
             ((rng.randint(-5, 30), rng.randint(-5, 30)) for _ in range(25))]
    boxes += boxes[:5] + [(0, 0, 20, 20), (3, 3, 5, 5)]
    zones = {1: [[_square(-10, -10, 12, 40)]], 2: [[_square(12, 0, 30, 18), _square(14, 2, 20, 9)]],
             3: [[_square(900, 900, 901, 901)]]}

    def inside(zone, x, y):
        if zone == 1:
            return x < 12
        return zone == 2 and 12 <= x < 30 and 0 <= y < 18 and not (14 <= x < 20 and 2 <= y < 9)

    fields = {(x, y) for b in boxes for x in range(b[0], b[2]) for y in range(b[1], b[3])}
    expected = {z: sum(inside(z, *f) for f in fields) for z in zones}
    covers = _frame(spark, {k: [[_square(*b, clockwise=k % 2)]] for k, b in enumerate(boxes)}, "cover")
    got = {r.id: r.covered_area for r in union_overlay(
        _frame(spark, zones), "id", covers, "cover", 16.0).collect()}
    for zone, area in expected.items():
        assert got.get(zone, 0.0) == pytest.approx(area, abs=1e-6)


def test_union_of_slanted_shapes_by_inclusion_and_exclusion():
    rng = random.Random(8)
    whole = (np.empty((0, 4)), np.array([[0.0, 50.0]]))
    for _ in range(60):
        a, b, c = ((_g([_convex(rng, rng.uniform(15, 30), rng.uniform(15, 30), rng.uniform(5, 14), 6)]),
                    np.empty((0, 2))) for _ in range(3))

        def area(*shapes):
            return spatial.covered_area(shapes[0], list(shapes[1:]), 50.0)

        assert area(whole, a, b) == pytest.approx(area(whole, a) + area(whole, b) - area(a, b), rel=1e-9)
        assert area(c, a, b, a) == pytest.approx(area(c, b, a), rel=1e-9)
        assert area(c, a, b) <= min(area(c, a) + area(c, b), area(whole, c)) + 1e-9


def test_reprojection_of_known_point(spark):
    df = spark.createDataFrame([Row(geometry=[[[{"x": 180.0, "y": 0.0}, {"x": 0.0, "y": 45.0}]]])],
                               f"geometry {GEOMETRY.simpleString()}")
    p = df.select(lonlat_to_web_mercator("geometry").alias("g")).first().g[0][0]
    assert p[0]["x"] == pytest.approx(20037508.342789244)
    assert p[0]["y"] == pytest.approx(0.0, abs=1e-6)
    assert p[1]["y"] == pytest.approx(5621521.486192066)


def test_blocked_kernel_matches_unblocked(monkeypatch):
    rng = random.Random(13)
    pairs = []
    for _ in range(40):
        a = _convex(rng, 0, 0, rng.uniform(1, 5), 60)
        b = _convex(rng, rng.uniform(-3, 3), rng.uniform(-3, 3), rng.uniform(1, 5), 45)
        pairs.append((_g([a]), _g([b])))
    whole = [pair_overlap(a, b) for a, b in pairs]
    monkeypatch.setattr(spatial, "BLOCK", 97)
    blocked = [pair_overlap(a, b) for a, b in pairs]
    for (i1, a1), (i2, a2) in zip(whole, blocked):
        assert i1 == i2 and a1 == pytest.approx(a2, rel=1e-12, abs=1e-12)
