"""Grouped statistics: weighted medians, shares of a group total, equal-width histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.expressions import ratio


def weighted_median(df: DataFrame, by: Sequence[str], value: str, weight: str,
                    out: str = "median", count_col: str | None = None) -> DataFrame:
    """Exact weighted median of ``value`` per ``by`` group.

    Equal values pool their weights; the median is the first value whose cumulative weight
    reaches half the total, and the mean of that value and the next larger one when the
    cumulative weight equals exactly half.  Rows are first reduced to one row per distinct
    (group, value) with partial aggregation, so the ordered window only sees distinct values
    of a group, not its rows.  Integer weights keep the half-way test exact.
    """
    pooled = df.groupBy(*by, value).agg(F.sum(weight).alias("_w"), F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy(*by).orderBy(value)
    whole = Window.partitionBy(*by)
    cum = F.sum("_w").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = (pooled
              .withColumn("_cum", cum)
              .withColumn("_total", F.sum("_w").over(whole))
              .withColumn("_next", F.lead(value).over(ordered))
              .withColumn("_rows", F.sum("_n").over(whole)))
    # The median row is the one where the cumulative weight crosses one half.
    prev = F.col("_cum") - F.col("_w")
    crossing = (2 * prev < F.col("_total")) & (2 * F.col("_cum") >= F.col("_total"))
    v = F.col(value).cast("double")
    median = F.when(2 * F.col("_cum") == F.col("_total"),
                    (v + F.coalesce(F.col("_next"), F.col(value)).cast("double")) / 2).otherwise(v)
    cols = [*by, median.alias(out)]
    if count_col:
        cols.append(F.col("_rows").alias(count_col))
    return staged.filter(crossing).select(*cols)


def weighted_median_interval(df: DataFrame, by: Sequence[str], value: str, weight: str,
                             z: float = 1.645) -> DataFrame:
    """Confidence interval (``lower``, ``upper``) of the weighted median per ``by`` group.

    The share of weight below the median has a standard error of its own; the bounds are the values at
    which the weighted distribution reaches one half less and plus ``z`` times that error (Woodruff's
    method).  Both are null where that leaves the range of shares, or without weight.
    """
    pooled = df.groupBy(*by, value).agg(F.sum(weight).alias("_w"),
                                        F.sum(F.col(weight) * F.col(weight)).alias("_ww"))
    whole = Window.partitionBy(*by)
    upto = whole.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("_w").over(whole)
    shares = pooled.select(
        *by, F.col(value).cast("double").alias("_v"),
        (F.sum("_w").over(upto) / F.nullif(total, F.lit(0))).alias("_share"),
        (z * 0.5 * F.sqrt(F.sum("_ww").over(whole)) / F.nullif(total, F.lit(0))).alias("_margin"))
    known = F.col("_margin") < 0.5
    return shares.groupBy(*by).agg(
        F.min(F.when(known & (F.col("_share") >= 0.5 - F.col("_margin")), F.col("_v"))).alias("lower"),
        F.min(F.when(known & (F.col("_share") >= 0.5 + F.col("_margin")), F.col("_v"))).alias("upper"))


def weighted_median_bucketed(df: DataFrame, by: Sequence[str], value: str, weight: str,
                             out: str = "median", count_col: str | None = None,
                             bucket_width: int = 64) -> DataFrame:
    """Weighted median for very large groups with many distinct values.

    Values are first pooled into coarse buckets of ``bucket_width``; a window over the
    buckets finds the bucket where the cumulative weight crosses one half, and only that
    bucket's distinct values are ranked.  Every window sees at most ``range / bucket_width``
    buckets or ``bucket_width`` values per group, whatever the group's size.  The value
    returned is an observed value whose weight below is at most half and whose weight at or
    below is at least half of the total.
    """
    b = F.floor(F.col(value) / F.lit(bucket_width)).alias("_bucket")
    fine = (df.groupBy(*by, b.alias("_bucket"), F.col(value))
            .agg(F.sum(weight).alias("_w"), F.count(F.lit(1)).alias("_n")))
    coarse = fine.groupBy(*by, "_bucket").agg(F.sum("_w").alias("_bw"), F.sum("_n").alias("_bn"))
    ow = Window.partitionBy(*by).orderBy("_bucket")
    whole = Window.partitionBy(*by)
    coarse = (coarse
              .withColumn("_bcum", F.sum("_bw").over(
                  ow.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("_total", F.sum("_bw").over(whole))
              .withColumn("_rows", F.sum("_bn").over(whole)))
    hit = coarse.filter((2 * (F.col("_bcum") - F.col("_bw")) < F.col("_total"))
                        & (2 * F.col("_bcum") >= F.col("_total")))
    inside = fine.join(hit.select(*by, "_bucket", (F.col("_bcum") - F.col("_bw")).alias("_base"),
                                  "_total", "_rows"), [*by, "_bucket"])
    vw = Window.partitionBy(*by).orderBy(value)
    inside = inside.withColumn("_cum", F.col("_base") + F.sum("_w").over(
        vw.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pick = inside.filter((2 * (F.col("_cum") - F.col("_w")) < F.col("_total"))
                         & (2 * F.col("_cum") >= F.col("_total")))
    cols = [*by, F.col(value).cast("double").alias(out)]
    if count_col:
        cols.append(F.col("_rows").alias(count_col))
    return pick.select(*cols)


def share_of_group(value: Column | str, by: Sequence[str], skip_nulls: bool = False) -> Column:
    """``value`` over its group total as a window column.

    Strict by default: one null value in the group blanks every share of the group.  With
    ``skip_nulls`` nulls are left out of the total (their own share stays null).
    """
    v = F.col(value) if isinstance(value, str) else value
    w = Window.partitionBy(*by)
    total = F.sum(v).over(w)
    if not skip_nulls:
        total = F.when(F.count(F.lit(1)).over(w) == F.count(v).over(w), total)
    return ratio(v, total)


def concat_values(c: Column | str, sep: str = ", ") -> Column:
    """Aggregate: the group's non-null values, sorted and joined by ``sep``; ``""`` when
    there are none.

    For small groups by construction (the labels of one school, the races of one county):
    the values of a group are gathered in one task.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.array_join(F.array_sort(F.collect_list(c)), sep)


def histogram(values: DataFrame, value: str, by: Sequence[str] = (), bins: int = 30) -> DataFrame:
    """Equal-width histogram with edges shared by all groups.

    With ``lo``/``hi`` the smallest/largest value and ``w = (hi − lo) / (bins − 1)``, bin ``k``
    covers ``(lo + (k − ½)w, lo + (k + ½)w]``, so ``lo`` falls in bin 0 and ``hi`` in the last
    bin.  Non-finite values are dropped.  Every (group, bin) appears, empty ones with ``n = 0``;
    when ``lo = hi`` each group has the single bin 0.  Output: ``*by, bin, lower, upper, n``.

    The bounds are one global aggregate: a single row, broadcast to the binning step (a join
    on a constant key, which Catalyst plans as a nested loop against that one row), so the
    values are never gathered anywhere.
    """
    v = F.col(value).cast("double")
    finite = values.filter(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
                           ).select(*by, v.alias("_v"), F.lit(0).alias("_k"))
    bounds = finite.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi")).select(
        F.lit(0).alias("_k"), "_lo", "_hi", ((F.col("_hi") - F.col("_lo")) / F.lit(bins - 1)
                                              ).alias("_w"))
    lo, hi, width = F.col("_lo"), F.col("_hi"), F.col("_w")
    binned = finite.join(F.broadcast(bounds), "_k")
    k = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.greatest(F.ceil((F.col("_v") - lo) / width - 0.5), F.lit(0)), F.lit(bins - 1)))
    counts = binned.groupBy(*by, k.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    # Bin numbers as a literal array, exploded per group: no join against a bin table.
    all_bins = F.when(hi == lo, F.array(F.lit(0))).otherwise(
        F.array(*[F.lit(b) for b in range(bins)]))
    groups = (finite.select(*by, "_k").distinct() if by else bounds.select("_k"))
    grid = groups.join(F.broadcast(bounds), "_k").select(
        *by, F.explode(all_bins).alias("bin"), "_lo", "_hi", "_w")
    edges = grid.select(
        *by, "bin",
        F.when(lo == hi, lo).otherwise(lo + (F.col("bin") - 0.5) * width).alias("lower"),
        F.when(lo == hi, hi).otherwise(lo + (F.col("bin") + 0.5) * width).alias("upper"))
    # Null-safe on the groups: a null group keeps its counts.
    same = F.col("bin") == F.col("_bin")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    counted = counts.select(*[F.col(c).alias(f"_of_{c}") for c in by],
                            F.col("bin").alias("_bin"), "n")
    out = edges.join(counted, same, "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return out.select(*by, "bin", "lower", "upper", F.col("n").cast("long").alias("n"))
