"""Overlay of polygon layers by pieces per grid cell.

Spark has no spatial index, and a bare spatial predicate in a join condition becomes a nested-loop
join.  Here every shape is cut along a square grid first, and layers are joined on the cell, so no shape
ever travels as a whole with its partners.

A *piece* is what a shape leaves in a cell: its edges there, relative to the cell's lower-left corner, and
``left``, the stretches of the cell's left border at which the shape comes in.  With these a horizontal line
through the cell enters and leaves the shape at known places, whatever lies outside the cell.

Areas come from a plane sweep.  Between two successive heights at which an edge ends or two edges meet,
widths change evenly, so the width half-way times the height is the exact area.  The width counts ground
under several shapes once, which gives the area of their union too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.functions.geometry import edge_coordinates
from civitas.session import stored

EPS = 1e-6  # metres: coordinate differences below this may be decided either way
AREA_EPS = 1e-6  # square metres: an overlap at most this large counts as touching only
# Largest edge-by-edge or height-by-edge block worked out at once.
BLOCK = 1 << 20
# Cells with more shapes than this are quartered before their union is measured, so often at most.
CROWD, QUARTERINGS = 48, 10

PIECE = "cx long, cy long, edges array<double>, left array<double>, box array<double>"
Piece = tuple[np.ndarray, np.ndarray]

PAIR_RESULT = T.StructType([
    T.StructField("intersects", T.BooleanType()),
    T.StructField("overlap_area", T.DoubleType()),
])


# ---------------------------------------------------------------------------------------
# Cutting shapes along a grid
# ---------------------------------------------------------------------------------------

def _sliced(edges: np.ndarray, axis: int, size: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges (x1, y1, x2, y2) cut at every grid line across an axis: the edge that each part comes from, its
    slice of the grid, and the part.  What lies on a line belongs to the slice beyond it."""
    ends = edges[:, [axis, axis + 2]]
    first = np.floor(ends.min(1) / size).astype(np.int64)
    count = np.floor(ends.max(1) / size).astype(np.int64) - first + 1
    at = np.repeat(np.arange(len(edges)), count)
    place = first[at] + np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
    parts = edges[at]
    start, step = parts[:, :2], parts[:, 2:] - parts[:, :2]
    lines = np.stack([place * size, (place + 1) * size])
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.clip(np.nan_to_num((lines - start[:, axis]) / step[:, axis], nan=0.0), 0.0, 1.0)
    out = np.column_stack([np.where(s[:, None] == 1, parts[:, 2:], start + s[:, None] * step)
                           for s in (t.min(0), t.max(0))])
    out[:, [axis, axis + 2]] = np.clip(out[:, [axis, axis + 2]], lines[0][:, None], lines[1][:, None])
    return at, place, out


def _border_spans(edges: np.ndarray, x: float) -> np.ndarray:
    """Stretches (from, to) of the vertical line at ``x`` with the shape on their left side.  An edge along the
    line belongs to the cell beyond, where it ends such a stretch or begins the shape."""
    low, high = np.minimum(edges[:, 0], edges[:, 2]), np.maximum(edges[:, 0], edges[:, 2])
    e = edges[(low < x) & (x <= high)]
    return np.sort(e[:, 1] + (x - e[:, 0]) * (e[:, 3] - e[:, 1]) / (e[:, 2] - e[:, 0])).reshape(-1, 2)


def cut(edges: np.ndarray, size: float, window: tuple[int, int, int, int] | None = None
        ) -> list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """The pieces of a shape with closed rings: cell, edges, left spans and box.

    ``window`` (first and last column, first and last row) leaves out all other cells.
    """
    if not len(edges):
        return []
    ends = edges.reshape(-1, 2)
    low, high = ends.min(0), ends.max(0)
    (x, y), (x1, y1) = np.floor(low / size).astype(int).tolist(), np.floor(high / size).astype(int).tolist()
    if (x, y) == (x1, y1) and not window:
        corner = np.array([x, y, x, y]) * size
        return [(x, y, edges - corner, np.empty((0, 2)), np.concatenate([low, high]) - corner)]
    at, cx, parts = _sliced(edges, 0, size)
    inner, cy, parts = _sliced(parts, 1, size)
    cx = cx[inner]
    columns, rows = (cx.min(), cx.max()), (cy.min(), cy.max())
    if window:
        columns, rows = window[:2], window[2:]
        keep = (cx >= columns[0]) & (cx <= columns[1]) & (cy >= rows[0]) & (cy <= rows[1])
        cx, cy, parts = cx[keep], cy[keep], parts[keep]
    spans = [np.empty((0, 3))] + [
        np.column_stack([np.full(len(s), c), s]) for c in range(columns[0], columns[1] + 2)
        if len(s := _border_spans(edges, c * size))]
    spans = np.concatenate(spans)
    # Spans are cut at the rows as upright edges are.
    of, sy, upright = _sliced(np.column_stack([spans[:, 0], spans[:, 1], spans[:, 0], spans[:, 2]]), 1, size)
    sx = spans[of, 0].astype(np.int64)
    keep = (upright[:, 3] > upright[:, 1]) & (sy >= rows[0]) & (sy <= rows[1])
    sx, sy, upright = sx[keep], sy[keep], upright[keep][:, [1, 3]]

    out = []
    for x, y in sorted({*zip(cx.tolist(), cy.tolist()), *zip(sx.tolist(), sy.tolist())}):
        if x > columns[1]:
            continue
        mine = parts[(cx == x) & (cy == y)] - np.array([x, y, x, y]) * size
        left, right = (upright[(sx == c) & (sy == y)] - y * size for c in (x, x + 1))
        xs = np.concatenate([mine[:, [0, 2]].ravel(), np.zeros(len(left)), np.full(len(right), size)])
        ys = np.concatenate([mine[:, [1, 3]].ravel(), left.ravel(), right.ravel()])
        if len(mine) or len(left):
            out.append((x, y, mine, left, np.array([xs.min(), ys.min(), xs.max(), ys.max()])))
    return out


def _spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt over ``spark.sql.shuffle.partitions`` tasks: measuring is CPU-bound Python work, while
    adaptive execution would gather as many tasks as their bytes allow.

    The hash is a new one, since an exchange on the keys themselves could be merged into one below."""
    spark = rows.sparkSession
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    return rows.repartition(int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism,
                            F.xxhash64(*keys))


def grid_pieces(shapes: DataFrame, id_col: str, size: float, within: bool = False) -> DataFrame:
    """One row per shape and cell that it meets: the id and the piece.

    With ``within``, each row has a cell (``cx``, ``cy``) of a grid twice as wide, and only the pieces in that
    cell are made.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            made = []
            for r in pdf.itertuples(index=False):
                window = (2 * r.cx, 2 * r.cx + 1, 2 * r.cy, 2 * r.cy + 1) if within else None
                made += [(r.id, x, y, e.ravel(), left.ravel(), box) for x, y, e, left, box in
                         cut(np.asarray(r.outline).reshape(-1, 4), size, window)]
            yield pd.DataFrame(made, columns=["id", "cx", "cy", "edges", "left", "box"])

    kind = shapes.schema[id_col].dataType.simpleString()
    return _spread(shapes, id_col).select(
        F.col(id_col).alias("id"), edge_coordinates("geometry").alias("outline"),
        *(["cx", "cy"] if within else [])).mapInPandas(
        rows, f"id {kind}, {PIECE}").withColumnRenamed("id", id_col)


# ---------------------------------------------------------------------------------------
# Measuring pieces of one cell
# ---------------------------------------------------------------------------------------

def _crossings(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Heights at which edges of ``a`` meet edges of ``b``."""
    step = max(1, BLOCK // max(len(b), 1))
    found = [np.empty(0)]
    r, s = b[:, 2:] - b[:, :2], a[:, 2:] - a[:, :2]
    for i in range(0, len(a), step):
        p, d = a[i:i + step, None, :2], s[i:i + step, None]
        across = d[..., 0] * r[:, 1] - d[..., 1] * r[:, 0]
        gap = b[:, :2] - p
        with np.errstate(divide="ignore", invalid="ignore"):
            t = (gap[..., 0] * r[:, 1] - gap[..., 1] * r[:, 0]) / across
            u = (gap[..., 0] * d[..., 1] - gap[..., 1] * d[..., 0]) / across
        i, j = np.nonzero((t >= 0) & (t <= 1) & (u >= 0) & (u <= 1))
        found.append(p[i, 0, 1] + t[i, j] * d[i, 0, 1])
    return np.concatenate(found)


def _scan(piece: Piece, heights: np.ndarray, size: float) -> tuple[np.ndarray, np.ndarray]:
    """Where lines at the heights enter and leave a piece: two arrays, one row per height."""
    edges, left = piece
    y, h = edges[:, [1, 3]], heights[:, None]
    hit = (y.min(1) <= h) & (h < y.max(1))
    with np.errstate(divide="ignore", invalid="ignore"):
        x = edges[:, 0] + (h - y[:, 0]) * (edges[:, 2] - edges[:, 0]) / (y[:, 1] - y[:, 0])
    inside = ((left[:, 0] <= h) & (h < left[:, 1])).any(1)
    # Places without a crossing lie on the right border, where an open stretch ends too.
    x = np.sort(np.column_stack([np.where(inside, 0.0, size), np.where(hit, x, size),
                                 np.full(len(heights), size)]), axis=1)
    most = int((hit.sum(1) + inside).max(initial=0))
    most += most % 2
    return x[:, 0:most:2], x[:, 1:most:2]


def covered_area(target: Piece, covers: list[Piece], size: float) -> float:
    """Area of the part of ``target`` that lies in at least one of ``covers``; 0 where that is nowhere wider and
    higher than ``EPS``, as along a shared border with rounded coordinates."""
    edges = np.concatenate([p[0] for p in covers])
    among = _crossings(edges, edges) if len(covers) > 1 else np.empty(0)
    ends = [part for p in (target, *covers) for part in (p[0][:, [1, 3]].ravel(), p[1].ravel())]
    heights = np.unique(np.concatenate([*ends, among, _crossings(target[0], edges)]))
    area, solid, step = 0.0, False, max(1, BLOCK // (len(edges) + len(target[0]) + 1))
    for i in range(0, len(heights) - 1, step):
        part = heights[i:i + step + 1]
        middle = (part[1:] + part[:-1]) / 2
        scans = [_scan(p, middle, size) for p in covers]
        starts, ends = (np.concatenate([s[k] for s in scans], axis=1) for k in (0, 1))
        order = np.argsort(starts, axis=1)
        starts, ends = (np.take_along_axis(x, order, axis=1) for x in (starts, ends))
        for a, b in zip(*(x.T[:, :, None] for x in _scan(target, middle, size))):
            reach = np.maximum.accumulate(np.clip(ends, a, b), axis=1)
            before = np.column_stack([a, reach[:, :-1]])
            width = np.maximum(0.0, reach - np.maximum(np.clip(starts, a, b), before)).sum(1)
            area += float(width @ np.diff(part))
            solid = solid or bool(((width > EPS) & (np.diff(part) > EPS)).any())
    return area if solid else 0.0


def _near(points: np.ndarray, edges: np.ndarray) -> bool:
    """Whether a point lies on an edge."""
    start, step = edges[:, :2], edges[:, 2:] - edges[:, :2]
    with np.errstate(divide="ignore", invalid="ignore"):
        t = ((points[:, None] - start) * step).sum(2) / (step * step).sum(1)
    t = np.clip(np.nan_to_num(t, nan=0.0), 0.0, 1.0)
    gap = points[:, None] - (start + t[..., None] * step)
    return bool(((gap * gap).sum(2) <= EPS * EPS).any())


def touching(a: Piece, b: Piece, size: float) -> bool:
    """Whether two pieces share a point, borders included."""
    if len(_crossings(a[0], b[0])):
        return True
    for p, q in ((a, b), (b, a)):
        points = np.concatenate([q[0][:, :2], q[0][:, 2:]])
        if _near(points, p[0]):
            return True
        enter, leave = _scan(p, points[:, 1], size)
        if ((enter <= points[:, :1]) & (points[:, :1] < leave)).any():
            return True
    return False


def overlap(a: Piece, b: Piece, size: float) -> tuple[bool, float]:
    """(intersects, overlap area) of two pieces; touching counts as intersecting, with no area."""
    area = covered_area(a, [b], size)
    return area > AREA_EPS or touching(a, b, size), area


def _piece(edges: np.ndarray, left: np.ndarray) -> Piece:
    return np.asarray(edges, float).reshape(-1, 4), np.asarray(left, float).reshape(-1, 2)


# ---------------------------------------------------------------------------------------
# Overlays
# ---------------------------------------------------------------------------------------

def overlay_pairs(left: DataFrame, left_id: str, right: DataFrame, right_id: str,
                  cell_size: float) -> DataFrame:
    """Every pair of shapes that come near each other, with ``intersects`` and ``overlap_area``.

    ``left`` and ``right`` carry ``geometry`` in the same planar coordinates; ids must be unique on each side.
    Pairs are spread evenly over tasks, which also breaks up crowded cells.
    """
    a = grid_pieces(left, left_id, cell_size).select(left_id, "cx", "cy", *[
        F.col(c).alias(f"a_{c}") for c in ("edges", "left", "box")])
    b = grid_pieces(right, right_id, cell_size).select(right_id, "cx", "cy", *[
        F.col(c).alias(f"b_{c}") for c in ("edges", "left", "box")])

    def apart(low: str, high: str, axis: int) -> Column:
        return F.col(low)[axis] > F.col(high)[axis + 2] + EPS

    near = a.join(b, ["cx", "cy"]).filter(~(apart("a_box", "b_box", 0) | apart("b_box", "a_box", 0)
                                            | apart("a_box", "b_box", 1) | apart("b_box", "a_box", 1)))

    @F.pandas_udf(PAIR_RESULT)
    def measure(ae: pd.Series, al: pd.Series, be: pd.Series, bl: pd.Series) -> pd.DataFrame:
        found = [overlap(_piece(p, q), _piece(r, s), cell_size) for p, q, r, s in zip(ae, al, be, bl)]
        return pd.DataFrame(found, columns=["intersects", "overlap_area"])

    # Non-deterministic, so that the optimizer evaluates it once per pair instead of inlining its struct
    # into every consumer.
    found = _spread(near, left_id, right_id).select(left_id, right_id, measure.asNondeterministic()(
        "a_edges", "a_left", "b_edges", "b_left").alias("_found"))
    return found.groupBy(left_id, right_id).agg(
        F.bool_or("_found.intersects").alias("intersects"),
        F.sum("_found.overlap_area").alias("overlap_area"))


def union_overlay(targets: DataFrame, target_id: str, covers: DataFrame, cover_id: str,
                  cell_size: float) -> DataFrame:
    """Per target that meets any cover: its id and ``covered_area``, ground under several covers counted
    once.

    All covers of a cell are measured together.  So that no cell holds many, one with more than ``CROWD``
    of them is quartered, again and again; copies of a cover, and all others where one fills the whole cell,
    are left out first.
    """
    cell = ["cx", "cy"]
    over, under = (stored(grid_pieces(df, name, cell_size), "grid-pieces")
                   for df, name in ((covers, cover_id), (targets, target_id)))
    found, size = [], cell_size
    for step in range(QUARTERINGS + 1):
        whole = over.filter(F.size("edges") == 0).groupBy(*cell).agg(F.min(cover_id).alias("_whole"))
        over = over.join(whole, cell, "left").filter(
            F.col("_whole").isNull() | (F.col("_whole") == F.col(cover_id))).drop("_whole")
        over = stored(over.dropDuplicates([*cell, "edges", "left"]), "grid-pieces")
        crowded = over.groupBy(*cell).count().filter(F.col("count") > CROWD).select(*cell)
        last = step == QUARTERINGS or crowded.isEmpty()
        ready = [over, under] if last else [df.join(crowded, cell, "left_anti") for df in (over, under)]
        found.append(_measured(ready[1], target_id, ready[0], size))
        if last:
            break
        size /= 2
        over, under = (stored(grid_pieces(pieces.join(crowded, cell, "left_semi").select(name, *cell).join(
            shapes.select(name, "geometry"), name), name, size, within=True), "grid-pieces")
            for pieces, shapes, name in ((over, covers, cover_id), (under, targets, target_id)))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.groupBy(target_id).agg(F.sum("area").alias("covered_area"))


def _measured(under: DataFrame, target_id: str, over: DataFrame, size: float) -> DataFrame:
    """Covered area of every target's piece in a cell with covers."""
    covers = over.groupBy("cx", "cy").agg(F.collect_list(F.struct("edges", "left")).alias("covers"))

    @F.pandas_udf("double")
    def measure(edges: pd.Series, left: pd.Series, covers: pd.Series) -> pd.Series:
        return pd.Series([covered_area(_piece(e, s), [_piece(c["edges"], c["left"]) for c in many], size)
                          for e, s, many in zip(edges, left, covers)], dtype=float)

    return _spread(under.join(covers, ["cx", "cy"]), target_id, "cx", "cy").select(
        target_id, measure("edges", "left", "covers").alias("area"))
