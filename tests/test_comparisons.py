"""Grade progression, rent comparison and county multipliers, worked out by hand."""

from __future__ import annotations

import os

import pytest

from civitas import queries
from civitas.plans import estimates, schools
from civitas.sources.tables import GRADE_COLUMNS

INF = float("inf")


def test_grades_follow_each_other_one_year_later(spark):
    def row(year, school, county, **grades):
        return (year, school, county, 1, "F", *[grades.get(g, 0) for g in GRADE_COLUMNS])

    # Made-up schools: one county with a gap in its years, one spelled in two ways.
    rows = [row("2017-18", "a", "Alder", kdgn=10, gr_1=4), row("2018-19", "a", "ALDER ", gr_1=8, gr_2=5),
            row("2018-19", "a", "ALDER ", gr_1=8, gr_2=5), row("2018-19", "b", "Alder", gr_1=1, gr_3=2),
            row("2017-18", "c", "Birch", kdgn=3), row("2019-20", "c", "Birch", gr_1=3)]
    enrollment = spark.createDataFrame(rows, "academic_year string, cds_code string, county string, "
                                       "ethnic int, gender string, " + ", ".join(
                                           f"{g} long" for g in GRADE_COLUMNS))
    codes = spark.createDataFrame([("Alder", 1), ("Birch", 2)], "county_name string, county_number int")
    got = {(r.year, r.county, r.grade): (r.students, r.next_students, r.ratio)
           for r in schools.grade_progression_by_county(enrollment, codes).collect()}
    assert len(got) == 12 and {k[:2] for k in got} == {("2017", "Alder")}
    assert got["2017", "Alder", "kdgn"] == (10, 9, 0.9)
    assert got["2017", "Alder", "gr_1"] == (4, 5, 1.25)
    assert got["2017", "Alder", "gr_2"] == (0, 2, INF)
    assert got["2017", "Alder", "gr_11"] == (0, 0, None)


def test_county_multiplier_only_where_reliable(spark):
    cells = spark.createDataFrame(
        [("Alder", "White", 10, 2000, True), ("Alder", "Black", 5, 2000, True),
         ("Birch", "White", None, 2000, True), ("Cedar", "White", 10, 2000, True),
         ("State", "White", 30, 9000, False)],
        "county string, race string, students long, total long, is_county boolean")
    state = spark.createDataFrame([("White", 4.0, 1.0), ("Black", 6.0, 2.0)],
                                  "race string, mult double, mult_se double")
    counties = spark.createDataFrame(
        [("Alder", "White", 3.0, 0.5, 30), ("Alder", "Black", 2.0, 0.5, 29),
         ("Cedar", "White", INF, None, 50)],
        "county string, race string, mult double, mult_se double, n_persons long")
    got = {(r.county, r.race): tuple(r)[4:]
           for r in estimates.expand_by_county(cells, state, counties).collect()}
    assert got == {("Alder", "White"): (30, "county", 3.0, 0.5, 30.0, 5.0, 0.5),
                   ("Alder", "Black"): (29, "state", 6.0, 2.0, 30.0, 10.0, 0.5),
                   ("Birch", "White"): (0, "state", 4.0, 1.0, 0.0, 0.0, None),
                   ("Cedar", "White"): (50, "state", 4.0, 1.0, 40.0, 10.0, 1.0),
                   ("State", "White"): (None, "state", 4.0, 1.0, 120.0, 30.0, 1.0)}


def test_rent_in_use_gives_the_published_multipliers(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rents = queries.multiplier_sensitivity(spark, root).collect()
    assert len({r.national_rent for r in rents}) == 11
    base = {(r.year, r.race_comb): r for r in rents if r.national_rent == 1150}
    for r in queries.student_multipliers(spark, root).collect():
        same = base.pop((r.year, r.race_comb))
        assert (same.mult, same.mult_se) == (pytest.approx(r.mult), pytest.approx(r.mult_se))
        assert same.relative == (1.0 if r.mult is not None and r.mult < INF else None)
    assert not base


def test_reported_children_next_to_the_estimate(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = {(r.county, r.race): r for r in queries.doubled_up_identification_gap(spark, root).collect()}
    cells = {(r.county, r.label): r.doubled_up for r in queries.dwelling_counts_from_pages(
        spark, root).filter("year = '2022-23'").collect()}
    expected = {k[0]: int(v.replace(",", "")) for k, v in cells.items()
                if k[1] == "White" and v and v.strip().replace(",", "").isdigit()}
    assert expected == {c: r.reported for (c, race), r in got.items()
                        if race == "White" and r.reported is not None}
    children = {(r.county, r.race_comb): r.students for r in queries.doubled_up_students_by_county(
        spark, root).collect()}
    assert children == {k: r.estimated for k, r in got.items() if r.estimated is not None}
    both = [r for r in got.values() if r.reported is not None and r.estimated is not None]
    assert both and all(r.gap == r.estimated - r.reported for r in both)
