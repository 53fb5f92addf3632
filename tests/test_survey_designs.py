"""Households as sampled units, replicate factors, small-area multipliers and median intervals."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from civitas import queries
from civitas.operators import replication, stats, survey
from civitas.plans import housing
from civitas.sources.tables import Tables
from tests.conftest import scale_dir


def test_households_as_clusters_by_hand(spark):
    # Weighted sums per household: 3·1 + 2·1 = 5, 4, and 0; H = 3, total 9.
    rows = [(1, 3, 1), (1, 2, 1), (2, 4, 1), (2, 9, 0), (3, 5, 0)]
    df = spark.createDataFrame(rows, "serial long, w long, y long")
    got = survey.SurveyDesign(df, "w", cluster="serial").total(F.col("y"), []).first()
    assert got.total == 9 and got.se == pytest.approx(math.sqrt((3 * (25 + 16) - 81) / 2))
    persons = survey.SurveyDesign(df, "w").total(F.col("y"), []).first()
    assert persons.se == pytest.approx(math.sqrt((5 * (9 + 4 + 16) - 81) / 4))


def test_factors_keep_their_laws(spark):
    persons = spark.createDataFrame([(7 * i % 1009, p) for i in range(300) for p in range(1 + i % 2)],
                                    "serial long, pernum int").repartition(7)
    rows = replication.household_factors(persons).orderBy("serial").collect()
    assert [r.position for r in rows] == list(range(1, 301))
    f = np.array([r.factors for r in rows]) - 1
    assert f.shape == (300, 80) and set(np.round(np.abs(f), 12).ravel()) == {0, round(math.sqrt(0.5), 12)}
    both = 4 / 80 * f @ f.T
    for gap, value in {0: 1, 1: -0.5, **dict.fromkeys(range(2, 30), 0)}.items():
        assert np.allclose(np.diagonal(both, gap), value), gap


def test_made_weights_give_successive_differences(spark):
    z = [3, 8, 1, 1, 10]
    df = replication.with_replicate_weights(spark.createDataFrame(
        [(i, w, 2021) for i, w in enumerate(z)], "serial long, perwt long, year int"))
    got = survey.SurveyDesign(df, "perwt", replicates="repwtp").total_replicate(F.lit(1), ["year"]).first()
    steps = np.diff([0, *z, 0])
    assert got.total == sum(z) and got.se_rep == pytest.approx(math.sqrt((steps ** 2).sum() / 2))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_small_area_multipliers(spark, scale):
    t = Tables(spark, scale_dir(scale))
    people = housing.classify(t.persons).select(
        "year", "countyfip", "race_comb", "perwt", "student_aged",
        F.coalesce(F.col("doubledup") == 1, F.lit(False)).alias("du")).toPandas()
    people = people[people.du & (people.perwt > 0)]
    state = housing.student_multipliers(t.persons).toPandas()
    names = t.county_codes.toPandas().set_index("countyfip")["county_name"]
    expected = {}
    for m in state[np.isfinite(state.mult.astype(float)) & state.mult_se.notna()].itertuples():
        group = people[(people.year == m.year) & (people.race_comb == m.race_comb)]
        share, var = 1 / m.mult, (m.mult_se / m.mult ** 2) ** 2
        own = {c: (len(g), (g.perwt * g.student_aged).sum() / g.perwt.sum(), var * len(group) / len(g))
               for c, g in group.groupby("countyfip") if c in names.index}
        low, high = 0.0, 10.0
        for _ in range(200):
            mid = (low + high) / 2
            larger = sum((q - share) ** 2 / (mid + v) for _, q, v in own.values()) > len(own)
            low, high = (mid, high) if larger else (low, mid)
        for c, name in names.items():
            n, q, v = own.get(c, (0, share, 0.0))
            g = low / (low + v) if n and low > 1e-15 else 0.0
            s = share + g * (q - share)
            b = g * v if n else low
            expected[m.year, name, m.race_comb] = (n, 1 / s, math.sqrt(b + (1 - g) ** 2 * var) / s ** 2)
    got = {tuple(r[:3]): tuple(r[3:]) for r in housing.county_multipliers_small_area(
        t.persons, t.county_codes).collect()}
    assert got.keys() == expected.keys() and len(got) > 58
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, rel=1e-6), key


def test_a_large_sample_keeps_its_own_share(spark):
    from civitas.operators.small_area import shrunk, variance_between
    rows = [([(0.2, 1e-8), (-0.2, 1e-8), (0.1, 5.0)],), ([(0.01, 1.0), (-0.01, 1.0)],)]
    df = spark.createDataFrame(rows, "areas array<struct<deviation: double, variance: double>>")
    wide, none = [r.v for r in df.select(variance_between(F.col("areas")).alias("v")).collect()]
    assert wide > 0.01 and none < 1e-15
    value, _ = shrunk(F.lit(0.7), F.lit(1e-8), F.lit(0.5), F.lit(1e-4), F.lit(wide))
    assert df.select(value.alias("v")).first().v == pytest.approx(0.7, abs=1e-6)


def test_standard_errors_side_by_side(spark):
    root = scale_dir("odd")
    got = queries.doubled_up_se_comparison(spark, root).toPandas()
    keys = ["year", "county", "race_comb"]
    totals = queries.doubled_up_totals(spark, root).toPandas()
    replicate = queries.doubled_up_totals_replicate_se(spark, root).toPandas()
    both = got.merge(totals, on=keys, suffixes=("", "_t")).merge(replicate, on=keys, suffixes=("", "_r"))
    assert len(got) == len(totals) == len(both)
    for a, b in (("count", "count_t"), ("se_person", "count_se"), ("se_replicate", "count_se_rep")):
        pd.testing.assert_series_equal(both[a], both[b], check_names=False)
    t = Tables(spark, root)
    people = housing.classify(t.persons).select("serial", "race_comb", "perwt", "doubledup").toPandas()
    h, state = people.serial.nunique(), t.county_codes.first().state_name
    for race, g in people.groupby("race_comb"):
        row = got[(got.county == state) & (got.race_comb == race)].iloc[0]
        if g.doubledup.isna().any():
            assert row[["count", "se_person", "se_household", "se_replicate", "design_effect"]].isna().all()
            continue
        z = (g.perwt * g.doubledup).groupby(g.serial).sum()
        assert row.se_household == pytest.approx(math.sqrt(max(0, (h * (z ** 2).sum() - z.sum() ** 2) / (h - 1))))


def test_median_interval_by_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(g, int(v), int(w)) for g, n in enumerate((1, 4, 40, 300)) for v, w in
            zip(rng.integers(0, 50, n), rng.integers(0, 9, n))] + [(9, 5, 0)]
    df = spark.createDataFrame(rows, "g int, v int, w int")
    got = {r.g: (r.lower, r.upper) for r in stats.weighted_median_interval(df, ["g"], "v", "w").collect()}
    for g, part in pd.DataFrame(rows, columns=["g", "v", "w"]).groupby("g"):
        total = part.w.sum()
        margin = 1.645 * 0.5 * math.sqrt((part.w ** 2).sum()) / total if total else 1
        shares = part.groupby("v").w.sum().cumsum() / max(total, 1)
        assert got[g] == ((None, None) if margin >= 0.5 else tuple(
            shares[shares >= 0.5 + side * margin].index[0] for side in (-1, 1)))


def test_median_interval_covers_the_true_median(spark):
    values = np.random.default_rng(5).normal(100, 20, (400, 60))
    df = spark.createDataFrame([(i, float(v)) for i, row in enumerate(values) for v in row], "g int, v double")
    got = stats.weighted_median_interval(df.withColumn("w", F.lit(2)), ["g"], "v", "w")
    covered = got.filter("lower <= 100 and upper >= 100").count()
    assert 0.84 < covered / 400 < 0.96
