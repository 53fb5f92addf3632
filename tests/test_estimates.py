"""The county by race combination on hand-built inputs (published figures of a few cells,
the rest made up), checking each step's order: share, filter, share, outer join."""

from __future__ import annotations

import pytest

from civitas.plans.estimates import ESTIMATE_COLUMNS, combine_estimates

MULT = 8.20421071654468


@pytest.fixture(scope="module")
def result(spark):
    students = spark.createDataFrame([
        ("Alameda", "AAPI", 278), ("Alameda", "White", 100),
        ("Calaveras", "White", 10),
        ("Lassen", "Black", 0), ("Lassen", "White", 7),
        ("Sierra", "White", 5),
        ("Alpine", "White", 3),
    ], "county string, race string, students long")
    population = spark.createDataFrame([
        ("Alameda", "AAPI", 537679), ("Alameda", "White", 1135454),
        ("Calaveras", "AAPI", 1038), ("Calaveras", "White", 20000),
        ("Lassen", "Black", 2748), ("Lassen", "White", 15000),
        ("Marin", "AIAN", 274), ("Marin", "White", 200000),
        ("Sierra", "White", 2692), ("Sierra", "Latino", 387),
        ("Alpine", "White", 730), ("Alpine", "AIAN", 400),
    ], "county string, race string, total long")
    mult = spark.createDataFrame([(r, MULT, 1.5) for r in
                                  ("AAPI", "AIAN", "Black", "Latino", "Other", "Two or More", "White")],
                                 "race string, mult double, mult_se double")
    doubled = spark.createDataFrame([
        ("Alameda", "AAPI", 5804.0, 1.0), ("Alameda", "White", 20086.0, 1.0),
        ("Marin", "AIAN", 17.0, 1.0), ("Marin", "White", 3147.0, 1.0),
    ], "county string, race string, count double, count_se double")
    out = combine_estimates(students, population, mult, doubled)
    assert out.columns == ESTIMATE_COLUMNS
    return {(r.county, r.race): r for r in out.collect()}


def test_ordinary_cell(result):
    r = result[("Alameda", "AAPI")]
    assert r.students == 278
    assert r.total_prop == pytest.approx(0.321360585201535, rel=1e-12)
    assert r.estimated_total == pytest.approx(2280.77057919942, rel=1e-12)
    assert r.doubledup_prop == pytest.approx(0.224179219775975, rel=1e-12)


def test_missing_students_give_zero_estimate(result):
    r = result[("Calaveras", "AAPI")]
    assert r.students is None
    assert r.estimated_total == 0 and r.estimated_total_se == 0 and r.estimated_prop == 0


def test_zero_students_stay_zero(result):
    r = result[("Lassen", "Black")]
    assert r.students == 0 and r.estimated_total == 0


def test_filtered_cell_returns_with_doubled_up_only(result):
    r = result[("Marin", "AIAN")]
    assert (r.students, r.total, r.total_prop, r.estimated_total, r.estimated_prop) == (
        None, None, None, None, None)
    assert r.doubledup == 17
    assert r.doubledup_prop == pytest.approx(0.00537294563843236, rel=1e-12)


def test_lone_kept_cell_takes_whole_estimate(result):
    r = result[("Sierra", "White")]
    assert r.total_prop == pytest.approx(0.874309840857421, rel=1e-12)
    assert r.estimated_prop == 1
    assert r.doubledup is None


def test_county_without_large_cell_or_doubled_up_rows_vanishes(result):
    assert not [k for k in result if k[0] == "Alpine"]


def test_margins_of_error(spark):
    from civitas.plans.estimates import homeless_estimates_moe
    df = spark.createDataFrame([("A", "White", 100.0, 10.0, 5.0, 10.0)],
                               "county string, race string, estimated_total double, "
                               "estimated_total_se double, doubledup double, doubledup_se double")
    r = homeless_estimates_moe(df).first()
    assert r.estimated_moe == pytest.approx(16.45)
    assert (r.estimated_lower, r.estimated_upper) == pytest.approx((83.55, 116.45))
    assert r.doubledup_lower == 0.0 and r.doubledup_upper == pytest.approx(21.45)


def test_by_year_table_contains_the_flagship(spark):
    from civitas import queries
    from tests.conftest import scale_dir
    root = scale_dir("odd")
    flagship = queries.homeless_estimates(spark, root)
    by_year = queries.homeless_estimates_by_year(spark, root).filter("year = '2022-23'").drop("year")

    def rows(df):
        return sorted((tuple(r) for r in df.collect()),
                      key=lambda t: tuple((x is None, str(x)) for x in t))

    got, expected = rows(by_year), rows(flagship)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:2] == e[:2]
        for a, b in zip(g[2:], e[2:]):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12)
