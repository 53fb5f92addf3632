"""Versioned tables, layers read by window, and quantiles from stored summaries."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from civitas import queries
from civitas.plans import schools
from civitas.sources import versions
from civitas.sources.layers import read_window, write_layer
from civitas.sources.tables import Tables
from tests.conftest import scale_dir


def test_a_failed_write_leaves_the_current_version(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(ValueError):
        versions.read_published(spark, root, "t")
    assert versions.publish(spark.range(3), root, "t") == 1
    with pytest.raises(Exception, match="stopped"):
        versions.publish(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit(
            "stopped"))).otherwise(F.col("id")).alias("id")), root, "t")
    assert versions.read_published(spark, root, "t").count() == 3
    reader = versions.read_published(spark, root, "t")
    assert versions.publish(spark.range(5), root, "t") == 2
    assert reader.count() == 3 and versions.read_published(spark, root, "t").count() == 5
    assert versions.read_published(spark, root, "t", 1).count() == 3


def _square(x, y, size):
    return [(x, y), (x, y + size), (x + size, y + size), (x + size, y)]


def test_window_reads_few_row_groups_and_the_right_shapes(spark, tmp_path):
    rng = random.Random(1)
    shapes = {i: [[_square(rng.uniform(-120, -110), rng.uniform(30, 40), rng.uniform(0, 0.3))]]
              for i in range(20_000)}
    shapes |= {-1: [[_square(-130, 20, 40)]],                                      # around the window
               -2: [[_square(-130, 20, 40), _square(-118, 33, 3)]],                # the window in its hole
               -3: [[[(-117, 34), (-116, 33.5)]]],                                 # a line through it
               -4: [[[(-116.9, 34.1)]]], -5: [[[(-100, 34.1)]]], -6: [],           # points, and nothing
               -7: [[[(-117.5, 33.0), (-117.5, 35.0), (-117.3, 35.0)]]],           # only its box may meet
               -8: [[_square(0, 0, 1)], [_square(-117.1, 33.9, 0.11)]]}            # by its second polygon
    df = spark.createDataFrame([(i, [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in polygon]
                                     for polygon in g]) for i, g in shapes.items()],
                               "feature_id long, geometry array<array<array<struct<x: double, y: double>>>>")
    path, window = str(tmp_path / "layer"), (-117.0, 34.0, -116.5, 34.5)
    write_layer(df, path)
    near = read_window(spark, path, window)
    expected = {-1, -3, -4, -8} | {i for i, g in shapes.items() if i >= 0
                                   if g[0][0][0][0] <= -116.5 and g[0][0][2][0] >= -117
                                   and g[0][0][0][1] <= 34.5 and g[0][0][2][1] >= 34}
    assert {r.feature_id for r in near.collect()} == expected
    plan = near._jdf.queryExecution().executedPlan()
    assert "PushedFilters: [IsNotNull(min_x)" in plan.toString()
    scanned = plan.collectLeaves().head().metrics().get("numOutputRows").get().value()
    assert 0 < scanned < len(shapes) / 2


def test_quantiles_from_stored_summaries(spark, tmp_path):
    absenteeism = Tables(spark, scale_dir("sf0.1")).absenteeism
    path = str(tmp_path / "summaries")
    years = sorted(r[0] for r in absenteeism.select("academic_year").distinct().collect())
    for year in reversed(years):
        stored = schools.extend_summaries(absenteeism.filter(F.col("academic_year") == year), path)
    # A year that lands again replaces its summary.
    stored = schools.extend_summaries(absenteeism.filter(F.col("academic_year") == years[0]), path)
    got = schools.absence_rate_quantiles(stored).collect()
    rates = schools.absenteeism_panel(absenteeism).filter("chronic is not null and eligible > 0").select(
        "academic_year", "reporting_category", (F.col("chronic") / F.col("eligible")).alias("rate")).toPandas()
    every = dict(list(rates.groupby(["academic_year", "reporting_category"])["rate"]))
    every |= {("all", k): v for k, v in rates.groupby("reporting_category")["rate"]}
    assert {(r.academic_year, r.reporting_category) for r in got} == every.keys()
    for r in got:
        values = every[r.academic_year, r.reporting_category]
        assert r.n_rates == len(values)
        for p in (10, 25, 50, 75, 90):
            q = r[f"p{p}"]
            assert (values == q).any() and (values < q).mean() <= p / 100 + 0.01 <= (values <= q).mean() + 0.02
