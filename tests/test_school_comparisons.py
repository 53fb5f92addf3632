"""School segregation, the school register, totals of all counties and the district regression, worked
out by plain loops."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from civitas import queries
from civitas.operators.regression import clustered_regression
from civitas.plans import schools
from civitas.sources.tables import GRADE_COLUMNS, SCHEMAS, Tables
from tests.conftest import scale_dir


def diversity(groups):
    n = sum(groups.values())
    return -sum(v / n * math.log(v / n) for v in groups.values() if v)


def spread(counts, place):
    """Weighted loss of diversity from the whole to its places."""
    whole, parts = defaultdict(int), defaultdict(lambda: defaultdict(int))
    for (cds, ethnic), n in counts.items():
        whole[ethnic] += n
        parts[cds[:place]][ethnic] += n
    total, e = sum(whole.values()), diversity(whole)
    return sum(sum(g.values()) * (e - diversity(g)) for g in parts.values() if sum(g.values())) / (total * e)


def test_segregation_matches_its_definition(spark):
    # Made-up schools: county "A" has two districts, "B" one school, "C" a single group, "D" no students.
    cells = {("0100001S1", 5): 30, ("0100001S1", 7): 10, ("0100001S2", 5): 5, ("0100001S2", 7): 25,
             ("0100002S3", 5): 8, ("0100002S3", 6): 2}
    rows = [("A", *k, n) for k, n in cells.items()] + [("A", "0100001S1", 5, 30)] + [
        ("B", "0200001S4", 5, 3), ("B", "0200001S4", 7, 4), ("C", "0300001S5", 5, 3), ("C", "0300001S6", 5, 9),
        ("D", "0400001S7", 5, 0)]
    enrollment = spark.createDataFrame(
        [("2017-18", cds, county, "", "", ethnic, "F", *[0] * len(GRADE_COLUMNS), n) for county, cds, ethnic, n in rows],
        "academic_year string, cds_code string, county string, district string, school string, ethnic int, "
        "gender string, " + ", ".join(f"{g} long" for g in GRADE_COLUMNS) + ", enr_total long")
    codes = spark.createDataFrame([(c, i) for i, c in enumerate("ABCD")], "county_name string, county_number int")
    got = {r.county: tuple(r)[2:] for r in schools.school_segregation_by_county(enrollment, codes).collect()}
    all_schools, districts = spread(cells, 9), spread(cells, 7)
    assert got["A"] == (80, 3, *map(pytest.approx, (all_schools, districts, all_schools - districts)))
    assert got["B"] == (7, 1, 0.0, 0.0, 0.0) and got["C"] == (12, 2, None, None, None)
    assert got["D"] == (0, 0, None, None, None)


def test_register_lists_names_and_years(spark):
    # Made-up names: white space around them and composed letters make no other name, case does.
    enrollment = spark.createDataFrame(
        [("2017-18", "01000010000001", "Peña Park "), ("2018-19", "01000010000001", "Peña Park"),
         ("2018-19", "01000010000001", "PEÑA PARK"), ("2018-19", None, "Lost"), ("2018-19", "x", " ")],
        "academic_year string, cds_code string, school string")
    absent = Tables(spark, scale_dir("sf0.001")).absenteeism.limit(0)
    row = {"academic_year": "2016-17", "aggregate_level": "S", "county_code": 1, "district_code": 1,
           "school_code": 1, "school_name": "Hill", "reporting_category": "TA"}
    absenteeism = absent.union(spark.createDataFrame([tuple(row.get(c) for c in absent.columns)] * 2, absent.schema))
    pages = spark.createDataFrame([], SCHEMAS["report_pages"])
    got = {tuple(r) for r in schools.school_register(enrollment, absenteeism, pages).collect()}
    assert got == {("01000010000001", "Hill | PEÑA PARK | Peña Park", "2016-17", "2018-19", 2, 1, 0),
                   ("x", "", "2018-19", "2018-19", 1, 0, 0)}


def test_all_counties_add_up_to_the_state(spark):
    root = scale_dir("sf0.01")
    got = queries.doubled_up_totals_all_counties(spark, root).toPandas()
    totals = queries.doubled_up_totals(spark, root).toPandas()
    state = Tables(spark, root).county_codes.first().state_name
    assert not got.duplicated(["year", "county", "race_comb"]).any()
    surveyed = got[got.source == "survey"].set_index(["county", "race_comb"])
    for r in totals[totals.county != state].to_dict("records"):
        mine = surveyed.loc[(r["county"], r["race_comb"])]
        assert (mine["count"], mine["count_se"]) == (r["count"], pytest.approx(r["count_se"]))
    assert (totals.county != state).sum() == (surveyed["count"] > 0).sum() and (got.source == "allocated").any()
    sums = got.groupby("race_comb")["count"].sum()
    for r in totals[totals.county == state].to_dict("records"):
        assert sums[r["race_comb"]] == pytest.approx(r["count"])


@pytest.mark.parametrize("unique", [True, False])
def test_regression_matches_the_matrix_formula(spark, unique):
    rng = np.random.default_rng(4)
    x, year, place = rng.normal(2, 1, 60), np.arange(60) % 3, np.arange(60) // 3
    if not unique:
        x = 1.0 + 0 * x
    weight, y = rng.integers(1, 90, 60).astype(float), 0.3 * x + year + rng.normal(0, 1, 60)
    rows = [(int(p), float(w), float(v), [("x", float(a)), (f"year {t}", 1.0)])
            for p, w, v, a, t in zip(place, weight, y, x, year)]
    schema = "place int, weight double, y double, terms array<struct<term: string, x: double>>"
    got = {r.term: tuple(r)[1:] for r in clustered_regression(spark.createDataFrame(rows, schema), "place").collect()}
    assert set(got) == {"x", "year 0", "year 1", "year 2"}
    if not unique:
        assert set(got.values()) == {(None, None, 60, 20)}
        return
    design = np.column_stack([x, *(year == t for t in range(3))]).astype(float)
    root = np.sqrt(weight)[:, None]
    found = np.linalg.lstsq(design * root, y * root[:, 0], rcond=None)[0]
    scores = design * (weight * (y - design @ found))[:, None]
    u = np.array([scores[place == p].sum(0) for p in range(20)])
    bread = np.linalg.inv((design * root).T @ (design * root))
    errors = np.sqrt(np.diag(bread @ u.T @ u @ bread))
    for term, b, e in zip(("x", "year 0", "year 1", "year 2"), found, errors):
        assert got[term] == (pytest.approx(b), pytest.approx(e), 60, 20)
    assert clustered_regression(spark.createDataFrame([], schema), "place").count() == 0
