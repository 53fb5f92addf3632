"""Weighted medians and histograms against brute force on small made-up groups."""

from __future__ import annotations

import random

import pytest

from civitas.operators.stats import histogram, weighted_median, weighted_median_bucketed


def _brute_median(pairs):
    """Expand by weight: the first value reaching half the weight; at exactly half, the mean
    with the next larger value."""
    total = sum(w for _, w in pairs)
    values = sorted({v for v, _ in pairs})
    cum = 0
    for i, v in enumerate(values):
        cum += sum(w for x, w in pairs if x == v)
        if 2 * cum >= total:
            if 2 * cum == total and i + 1 < len(values):
                return (v + values[i + 1]) / 2
            return float(v)


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(5)
    rows = []
    for g in range(40):
        for _ in range(rng.randint(1, 12)):
            rows.append((f"g{g}", rng.choice([0, 500, 700, 700, 900, 1200, rng.randint(0, 3000)]),
                         rng.randint(1, 6)))
    rows += [("tie", 100, 1), ("tie", 300, 1)]       # exact half: mean of 100 and 300
    rows += [("zero", 0, 4)]                          # a rent of 0 is a value like any other
    return rows


def test_weighted_median_matches_brute_force(spark, groups):
    df = spark.createDataFrame(groups, "g string, v int, w long")
    got = {r.g: (r.m, r.n) for r in weighted_median(df, ["g"], "v", "w", "m", "n").collect()}
    by = {}
    for g, v, w in groups:
        by.setdefault(g, []).append((v, w))
    assert set(got) == set(by)
    for g, pairs in by.items():
        assert got[g][0] == _brute_median(pairs)
        assert got[g][1] == len(pairs)
    assert got["tie"][0] == 200.0


def test_bucketed_median_is_within_rank_bounds(spark, groups):
    df = spark.createDataFrame(groups, "g string, v int, w long")
    got = {r.g: r.m for r in weighted_median_bucketed(df, ["g"], "v", "w", "m",
                                                      bucket_width=64).collect()}
    by = {}
    for g, v, w in groups:
        by.setdefault(g, []).append((v, w))
    for g, pairs in by.items():
        total = sum(w for _, w in pairs)
        m = got[g]
        assert m in {float(v) for v, _ in pairs}
        assert sum(w for v, w in pairs if v < m) <= 0.51 * total
        assert sum(w for v, w in pairs if v <= m) >= 0.49 * total


def test_histogram_edges_and_counts(spark):
    values = [0.0, 0.1, 0.5, 0.5, 0.9, 1.0, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = histogram(df, "x").orderBy("bin").collect()
    assert len(rows) == 30
    w = 1.0 / 29
    assert rows[0].lower == pytest.approx(-0.5 * w) and rows[29].upper == pytest.approx(1 + 0.5 * w)
    assert sum(r.n for r in rows) == 6
    assert rows[0].n == 1 and rows[29].n == 1
    k = [r.bin for r in rows if r.lower < 0.5 <= r.upper][0]
    assert rows[k].n == 2


def test_histogram_of_constant_values_has_one_bin(spark):
    df = spark.createDataFrame([(0.25,), (0.25,)], "x double")
    rows = histogram(df, "x").collect()
    assert [(r.bin, r.lower, r.upper, r.n) for r in rows] == [(0, 0.25, 0.25, 2)]


def test_histogram_by_group_shares_edges_and_fills_empty_bins(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 1.0), ("b", 0.5)], "g string, x double")
    rows = histogram(df, "x", by=["g"]).collect()
    assert len(rows) == 60
    assert sum(r.n for r in rows if r.g == "b") == 1
    lows = {(r.bin, r.lower) for r in rows if r.g == "a"}
    assert lows == {(r.bin, r.lower) for r in rows if r.g == "b"}


def test_concat_values_skips_nulls(spark):
    from civitas.operators.stats import concat_values
    df = spark.createDataFrame([("a", "Latino"), ("a", None), ("a", "Asian"), ("b", None)],
                               "g string, v string")
    got = {r.g: r.s for r in df.groupBy("g").agg(concat_values("v").alias("s")).collect()}
    assert got == {"a": "Asian, Latino", "b": ""}
