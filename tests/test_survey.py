"""Survey estimators against hand-derived values.

The design size n = 1,826,300 and the domain weights below are constructed to have the
moments of published cells; they are not real records.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from civitas.operators import survey

N = 1_826_300


def _domain(spark, rows):
    return spark.createDataFrame(rows, "d string, w long, y int, x int")


def _total(spark, rows):
    m = survey.moments(_domain(spark, rows), ["d"], "w", F.col("y"))
    t, se = survey.finish_total(m, F.lit(N))
    return m.select(t.alias("t"), se.alias("se")).first()


def _ratio(spark, rows):
    m = survey.moments(_domain(spark, rows), ["d"], "w", F.col("y"), F.col("x"))
    r, se = survey.finish_ratio(m, F.lit(N))
    return m.select(r.alias("r"), se.alias("se")).first()


def test_total_and_se(spark):
    got = _total(spark, [("a", w, 1, 0) for w in (2, 1, 43, 76, 91)])
    assert got.t == 213
    assert got.se == pytest.approx(126.138748492634, rel=1e-9)


def test_one_person_total_has_se_equal_to_total(spark):
    got = _total(spark, [("a", 20, 1, 0)])
    assert got.t == 20
    assert got.se == pytest.approx(20, rel=1e-6)


def test_ratio_and_se(spark):
    got = _ratio(spark, [("a", w, 1, 1 if w == 2 else 0) for w in (2, 1, 43, 76, 91)])
    assert got.r == pytest.approx(106.5)
    assert got.se == pytest.approx(122.910570219878, rel=1e-9)


def test_ratio_of_equal_sums_is_one_with_zero_se(spark):
    got = _ratio(spark, [("a", w, 1, 1) for w in (2, 1, 43, 76, 91)])
    assert got.r == 1.0
    assert got.se == 0.0


def test_zero_denominator_is_infinite_with_null_se(spark):
    got = _ratio(spark, [("a", w, 1, 0) for w in (2, 1, 43)])
    assert math.isinf(got.r) and got.r > 0
    assert got.se is None


def test_zero_over_zero_is_null(spark):
    got = _ratio(spark, [("a", w, 0, 0) for w in (2, 1, 43)])
    assert got.r is None and got.se is None


def test_null_value_blanks_the_domain(spark):
    df = spark.createDataFrame([("a", 2, 1), ("a", 3, None), ("b", 4, 1)], "d string, w long, y int")
    m = survey.moments(df, ["d"], "w", F.col("y"))
    t, se = survey.finish_total(m, F.lit(10))
    got = {r.d: (r.t, r.se) for r in m.select("d", t.alias("t"), se.alias("se")).collect()}
    assert got["a"] == (None, None)
    assert got["b"][0] == 4


def test_rollup_equals_direct_moments(spark):
    rows = [("a", 3, 1, 0), ("a", 5, 0, 0), ("b", 7, 1, 1), ("c", 11, 1, 0)]
    df = _domain(spark, rows).withColumn("g", F.lit(1))
    fine = survey.moments(df, ["g", "d"], "w", F.col("y"), F.col("x"))
    coarse = survey.rollup(fine, ["g"]).first().asDict()
    direct = survey.moments(df, ["g"], "w", F.col("y"), F.col("x")).first().asDict()
    assert coarse == direct


def test_replicate_total_se(spark):
    df = spark.createDataFrame([("a", 10, 1, [11, 9, 10]), ("a", 5, 1, [5, 6, 4])],
                               "d string, w long, y int, rep array<int>")
    m = survey.moments(df, ["d"], "w", F.col("y"))
    reps = survey.replicate_moments(df, ["d"], "rep", F.col("y"))
    got = survey.total_replicate_se(m, reps, ["d"], 4 / 80).first().se_rep
    # replicate totals 16, 15, 14 against 15
    assert got == pytest.approx(math.sqrt(4 / 80 * (1 + 0 + 1)))


def test_replicate_ratio_se_is_null_with_an_infinite_replicate(spark):
    df = spark.createDataFrame([("a", 10, 1, 1, [11, 0]), ("a", 5, 1, 0, [5, 6])],
                               "d string, w long, y int, x int, rep array<int>")
    m = survey.moments(df, ["d"], "w", F.col("y"), F.col("x"))
    reps = survey.replicate_moments(df, ["d"], "rep", F.col("y"), F.col("x"))
    assert survey.ratio_replicate_se(m, reps, ["d"], 4 / 80).first().se_rep is None


def test_design_object(spark):
    df = spark.createDataFrame([("a", 10, 1, 1, [11, 9]), ("a", 5, 1, 0, [5, 6]),
                                ("b", 7, 0, 0, [7, 7])],
                               "d string, w long, y int, x int, rep array<int>")
    design = survey.SurveyDesign(df, "w", replicates="rep", scale=0.5)
    t = {r.d: r for r in design.total(F.col("y"), ["d"]).collect()}
    assert t["a"].total == 15 and t["b"].total == 0
    tr = {r.d: r for r in design.total_replicate(F.col("y"), ["d"]).collect()}
    assert tr["a"].se_rep == pytest.approx(math.sqrt(0.5 * (1 + 0)))
    rr = {r.d: r for r in design.ratio_replicate(F.col("y"), F.col("x"), ["d"]).collect()}
    assert rr["a"].ratio == 1.5
    sub = design.total(F.col("y"), ["d"], where=F.col("d") == "a").collect()
    assert len(sub) == 1 and sub[0].total == 15


def test_domains_without_any_value_keep_their_replicate_error(spark):
    df = spark.createDataFrame([("a", 2, 0, 0, [1, 3]), ("b", 2, 1, 1, [1, 3]), ("b", 1, 0, 0, [5, 5])],
                               "d string, w long, y long, x long, rep array<long>")
    m = survey.moments(df, ["d"], "w", F.col("y"), F.col("x"))
    reps = survey.replicate_moments(df, ["d"], "rep", F.col("y"), F.col("x"))
    total = {r.d: r.se_rep for r in survey.total_replicate_se(m, reps, ["d"], 0.5).collect()}
    ratio = {r.d: r.se_rep for r in survey.ratio_replicate_se(m, reps, ["d"], 0.5).collect()}
    assert total == {"a": 0.0, "b": 1.0}
    assert ratio == {"a": None, "b": 0.0}
