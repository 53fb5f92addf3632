"""Weighted survey totals and ratios with standard errors.

Estimates are built in two steps so that one scan of the microdata serves every domain:

1. ``moments`` aggregates additive sufficient statistics per finest domain (row counts,
   weighted sums and weighted sums of squares), and ``replicate_moments`` one weighted sum
   per domain and replicate weight.  Spark computes them with partial (map-side)
   aggregation, so a hot domain never gathers its rows in one task.
2. ``rollup`` re-adds moments at any coarser key (a county total, a state total) and the
   ``finish_*`` functions turn moments into estimates.

Variance follows with-replacement Taylor linearisation without strata or clusters, with
``n`` the number of rows of the whole design (not of the domain):

* total ``T = Σwy``:  ``Var = (n·Σ(wy)² − T²) / (n − 1)``
* ratio ``R = Σwy / Σwx``:  ``Var = n/(n−1) · (Σw²y² − 2R·Σw²xy + R²·Σw²x²) / X²``

Replicate variance is ``scale · Σ_r (θ_r − θ)²`` with one estimate ``θ_r`` per replicate
weight (successive-difference / jackknife designs, ``scale = 4/80`` for 80 replicates).

Missing values are strict: a domain holding a null ``y`` (or ``x``) gets a null estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.functions.expressions import no_nan, ratio

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _is_integral(df: DataFrame, expr: Column) -> bool:
    dtype = df.select(expr.alias("_probe")).schema["_probe"].dataType
    return isinstance(dtype, _INTEGRAL)


def moments(df: DataFrame, by: Sequence[str], weight: str, y: Column, x: Column | None = None
            ) -> DataFrame:
    """Additive moments per ``by`` group.

    Columns: ``m_rows`` (rows in the group), ``m_valid`` (rows whose ``y`` and ``x`` are
    known), ``m_y = Σwy``, ``m_yy = Σ(wy)²``; with ``x`` also ``m_x``, ``m_xx``, ``m_xy``
    (as ``Σw²x²``, ``Σw²xy``).  Replicate sums come from ``replicate_moments``.
    """
    w = F.col(weight)
    valid = y.isNotNull() if x is None else (y.isNotNull() & x.isNotNull())
    wy = w * y
    aggs = [F.count(F.lit(1)).alias("m_rows"),
            F.count(F.when(valid, F.lit(1))).alias("m_valid"),
            F.sum(wy).alias("m_y"),
            F.sum(wy * wy).alias("m_yy")]
    if x is not None:
        wx = w * x
        aggs += [F.sum(wx).alias("m_x"), F.sum(wx * wx).alias("m_xx"),
                 F.sum(wx * wy).alias("m_xy")]
    return df.groupBy(*by).agg(*aggs)


def replicate_moments(df: DataFrame, by: Sequence[str], replicates: str, y: Column,
                      x: Column | None = None) -> DataFrame:
    """Replicate sums in long form: one row per (``by``, ``rep``) with ``r_y = Σ w_rep·y``
    (and ``r_x = Σ w_rep·x``), ``rep`` numbering the entries of the ``replicates`` array
    from 1.  Rows without a value add nothing and aren't exploded, so a domain of such rows alone has
    no replicate sums; the standard errors below take them as zero.

    Each row is exploded into its replicate weights and summed by a hash aggregate keyed on
    (domain, replicate): the work per row is one update per replicate, as with one sum column
    per replicate, but the stage stays narrow enough for whole-stage code generation and the
    number of replicates is not baked into the plan.
    """
    values = df.select(*by, replicates, y.alias("_y"), *([] if x is None else [x.alias("_x")]))
    adds = F.col("_y") != 0 if x is None else (F.col("_y") != 0) | (F.col("_x") != 0)
    # Rows that add nothing give one row without a position.  A filter in front would repeat the whole
    # expression behind ``y``, which can grow too large to be compiled.
    long = values.select(*by, *values.columns[len(by) + 1:], F.posexplode_outer(
        F.when(adds, F.col(replicates))).alias("_pos", "_rw")).filter(F.col("_pos").isNotNull())
    aggs = [F.sum(F.col("_rw") * F.col("_y")).alias("r_y")]
    if x is not None:
        aggs.append(F.sum(F.col("_rw") * F.col("_x")).alias("r_x"))
    return long.groupBy(*by, (F.col("_pos") + 1).alias("rep")).agg(*aggs)


def cluster_moments(df: DataFrame, by: Sequence[str], weight: str, y: Column, cluster: str) -> DataFrame:
    """Moments of a total as from :func:`moments`, but with the clusters (such as households) as the
    sampled units: ``m_yy`` adds up the squares of their weighted sums."""
    units = moments(df, [*by, cluster], weight, y)
    return units.groupBy(*by).agg(
        F.sum("m_rows").alias("m_rows"), F.sum("m_valid").alias("m_valid"), F.sum("m_y").alias("m_y"),
        F.sum(F.col("m_y") * F.col("m_y")).alias("m_yy"))


def rollup(m: DataFrame, by: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Re-add moments at a coarser key; ``carry`` columns are constant and kept as they are."""
    cols = [c for c in m.columns if c.startswith("m_")]
    return m.groupBy(*by).agg(*[F.sum(c).alias(c) for c in cols],
                              *[F.max(c).alias(c) for c in carry])


def with_design_size(m: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Attach ``n``, the number of design rows, from moments whose groups cover every row.

    The moments table is small (one row per domain), so this window never sees raw rows.
    """
    return m.withColumn("n", F.sum("m_rows").over(Window.partitionBy(*per)))


def _strict(m_valid: Column, m_rows: Column, value: Column) -> Column:
    return F.when(m_valid == m_rows, value)


def _root(variance: Column) -> Column:
    """Standard error of a variance, rounding noise below zero taken as zero; null stays null, as
    for a design of one person."""
    return F.when(variance.isNotNull(), F.sqrt(F.greatest(variance, F.lit(0.0))))


def finish_total(m: DataFrame, n: Column, exact: bool = True) -> tuple[Column, Column]:
    """Columns (total, se) from total moments and the design size ``n``.

    With integral weights and values the variance numerator is evaluated exactly in
    decimal arithmetic before the square root.
    """
    t, tt = F.col("m_y"), F.col("m_yy")
    if exact:
        dec = T.DecimalType(38, 0)
        num = (n.cast(dec) * tt.cast(dec) - t.cast(dec) * t.cast(dec)).cast("double")
    else:
        num = n.cast("double") * tt.cast("double") - t.cast("double") * t.cast("double")
    var = num / F.nullif(n.cast("double") - 1, F.lit(0.0))
    total = _strict(F.col("m_valid"), F.col("m_rows"), t.cast("double"))
    se = _strict(F.col("m_valid"), F.col("m_rows"), _root(var))
    return total, se


def finish_ratio(m: DataFrame, n: Column) -> tuple[Column, Column]:
    """Columns (ratio, se) from ratio moments.

    ``X = 0`` gives +Infinity when ``Σwy > 0`` and null when it is 0, with a null SE.
    """
    y, x = F.col("m_y").cast("double"), F.col("m_x").cast("double")
    r = ratio(y, x)
    a, b, c = (F.col(k).cast("double") for k in ("m_yy", "m_xy", "m_xx"))
    nd = n.cast("double")
    var = nd / F.nullif(nd - 1, F.lit(0.0)) * (a - 2 * r * b + r * r * c) / (x * x)
    se = F.when(x != 0, _root(no_nan(var)))
    ok = F.col("m_valid") == F.col("m_rows")
    return F.when(ok, r), F.when(ok, se)


def total_replicate_se(m: DataFrame, reps: DataFrame, by: Sequence[str], scale: float
                       ) -> DataFrame:
    """(by..., se_rep) with ``se_rep = sqrt(scale · Σ_rep (T_rep − T)²)``, strict in nulls.

    ``m`` holds the moments and ``reps`` the replicate moments of the same domains; both are
    small (one row per domain, or per domain and replicate).
    """
    j = m.select(*by, "m_y", "m_valid", "m_rows").join(reps, list(by), "left").withColumn(
        "r_y", F.coalesce("r_y", F.lit(0)))
    t = F.col("m_y").cast("double")
    dev = j.groupBy(*by).agg(
        F.sum((F.col("r_y") - t) * (F.col("r_y") - t)).alias("_dev"),
        F.max(F.col("m_valid") == F.col("m_rows")).alias("_ok"))
    return dev.select(*by, F.when(F.col("_ok"), F.sqrt(F.lit(scale) * F.col("_dev")))
                      .alias("se_rep"))


def ratio_replicate_se(m: DataFrame, reps: DataFrame, by: Sequence[str], scale: float
                       ) -> DataFrame:
    """(by..., se_rep) for a ratio; null when the ratio or any replicate ratio is null or
    infinite, or the domain holds a null value."""
    inf = F.lit(float("inf"))
    r = ratio("m_y", "m_x")
    j = m.select(*by, "m_y", "m_x", "m_valid", "m_rows").join(reps, list(by), "left").select(
        *by, r.alias("_r"), ratio("r_y", "r_x").alias("_rr"),
        (F.col("m_valid") == F.col("m_rows")).alias("_valid"))
    bad = F.col("_rr").isNull() | (F.abs(F.col("_rr")) == inf)
    dev = j.groupBy(*by).agg(
        F.sum((F.col("_rr") - F.col("_r")) * (F.col("_rr") - F.col("_r"))).alias("_dev"),
        F.max(bad).alias("_bad"), F.max("_r").alias("_r"), F.max("_valid").alias("_valid"))
    ok = (F.col("_valid") & ~F.col("_bad") & F.col("_r").isNotNull()
          & (F.abs(F.col("_r")) != inf))
    return dev.select(*by, F.when(ok, F.sqrt(F.lit(scale) * F.col("_dev"))).alias("se_rep"))


class SurveyDesign:
    """A table of sampled rows with their weights, for domain estimates.

    ``n`` is fixed when the design is declared: restricting the design to a subpopulation
    keeps the full design's size, as linearisation requires.  ``replicates`` names an array
    column of replicate weights and ``scale`` their variance scale.  ``cluster`` names the sampled unit
    where whole groups of rows were drawn, such as households; totals then take it for the source of
    variance.
    """

    def __init__(self, data: DataFrame, weight: str, replicates: str | None = None,
                 scale: float = 4 / 80, cluster: str | None = None):
        self.data = data
        self.weight = weight
        self.replicates = replicates
        self.scale = scale
        self.cluster = cluster
        self.n = data.select(F.count_distinct(cluster) if cluster else F.count(F.lit(1))).scalar()

    def _domain(self, where: Column | None) -> DataFrame:
        return self.data if where is None else self.data.filter(where)

    def total(self, y: Column, by: Sequence[str], where: Column | None = None) -> DataFrame:
        df = self._domain(where)
        m = (cluster_moments(df, by, self.weight, y, self.cluster) if self.cluster
             else moments(df, by, self.weight, y))
        exact = _is_integral(self.data, F.col(self.weight) * y)
        total, se = finish_total(m, self.n, exact)
        return m.select(*by, total.alias("total"), se.alias("se"))

    def ratio(self, y: Column, x: Column, by: Sequence[str], where: Column | None = None
              ) -> DataFrame:
        """Ratios with linearization standard errors, rows taken for the sampled units."""
        if self.cluster:
            raise ValueError("ratios are estimated from designs without clusters")
        m = moments(self._domain(where), by, self.weight, y, x)
        r, se = finish_ratio(m, self.n)
        return m.select(*by, r.alias("ratio"), se.alias("se"))

    def total_replicate(self, y: Column, by: Sequence[str], where: Column | None = None
                        ) -> DataFrame:
        """Totals with replicate-weight standard errors."""
        df = self._domain(where)
        m = moments(df, by, self.weight, y)
        se = total_replicate_se(m, replicate_moments(df, by, self.replicates, y), by,
                                self.scale)
        total = _strict(F.col("m_valid"), F.col("m_rows"), F.col("m_y").cast("double"))
        return m.join(se, list(by)).select(*by, total.alias("total"), "se_rep")

    def ratio_replicate(self, y: Column, x: Column, by: Sequence[str],
                        where: Column | None = None) -> DataFrame:
        """Ratios with replicate-weight standard errors."""
        df = self._domain(where)
        m = moments(df, by, self.weight, y, x)
        se = ratio_replicate_se(m, replicate_moments(df, by, self.replicates, y, x), by,
                                self.scale)
        r = F.when(F.col("m_valid") == F.col("m_rows"), ratio("m_y", "m_x"))
        return m.join(se, list(by)).select(*by, r.alias("ratio"), "se_rep")
