"""Shares, trends and estimates from report pages, worked out by hand on made-up pages."""

from __future__ import annotations

import datetime as dt

import pytest

from civitas.plans import estimates, reports
from civitas.sources.tables import REPORT_PAGES


def _page(number, cds, year, place, counts):
    rows = "".join(f"<tr><td>{label}</td><td>1</td><td>{n}</td></tr>" for label, n in counts)
    return (number, f"https://example.test/{number}", cds, "state" if cds == "00" else "county",
            year, dt.datetime(2024, 1, 1), 200,
            f'<table id="grdEnrByDwellingTotals"><tr><td>{place}</td></tr></table>'
            f'<table id="grdEnrByDwelling"><tr><th>Race</th></tr>{rows}</table>')


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up pages: two counties, one of them with a hidden count, and the state's own page.
    pages = spark.createDataFrame([
        _page(1, "07", "2021-22", "Alder", [("Hispanic or Latino", 30), ("White", 10)]),
        _page(2, "07", "2022-23", "Alder", [("Hispanic or Latino", 20), ("Asian", 15),
                                            ("Filipino", 5), ("White", 40)]),
        _page(3, "08", "2022-23", "Birch", [("Hispanic or Latino", "*"), ("White", 20)]),
        _page(4, "00", "2022-23", "State", [("Hispanic or Latino", 900), ("White", 100)]),
    ], REPORT_PAGES)
    codes = spark.createDataFrame([(1, 7, "Alder", 6, "Westmarch")],
                                  "countyfip int, county_number int, county_name string, "
                                  "statefip int, state_name string")
    return pages, codes


def test_share_by_county(tables):
    got = {(r.county, r.year): (r.latino, r.total, r.latino_share, r.latino_percent)
           for r in reports.homeless_share_by_county(*tables).collect()}
    assert got == {("Alder", "2021-22"): (30, 40, 0.75, 75.0),
                   ("Alder", "2022-23"): (20, 80, 0.25, 25.0),
                   ("Birch", "2022-23"): (None, 20, None, None)}


def test_share_by_year_pools_counties_without_the_state_page(tables):
    got = {r.year: (r.latino, r.total, r.percentage)
           for r in reports.homeless_share_by_year(*tables).collect()}
    assert got == {"2021-22": (30, 40, 75.0), "2022-23": (20, 100, 20.0)}


def test_index_starts_at_the_first_year(tables):
    got = {(r.county, r.year): (r.first_year, r.trend_index)
           for r in reports.homeless_count_index(*tables).collect()}
    assert got == {("Alder", "2021-22"): ("2021-22", 1.0), ("Alder", "2022-23"): ("2021-22", 2.0),
                   ("Birch", "2022-23"): ("2022-23", 1.0)}


def test_students_in_long_form(tables):
    got = {(r.county, r.race): r.students
           for r in estimates.student_counts_long(*tables, year="2022-23").collect()}
    assert got == {("Alder", "Latino"): 20, ("Alder", "AAPI"): 20, ("Alder", "White"): 40,
                   ("Birch", "White"): 20, ("Westmarch", "Latino"): 900, ("Westmarch", "White"): 100}


def test_students_are_scaled_by_the_multiplier_of_their_group(spark, tables, monkeypatch):
    multipliers = spark.createDataFrame(
        [(2021, "White", 8.0, 0.5), (2021, "Latino", 4.0, 0.25), (2020, "White", 99.0, 9.0)],
        "year int, race_comb string, mult double, mult_se double")
    monkeypatch.setattr(estimates.housing, "student_multipliers", lambda persons: multipliers)
    pages, codes = tables
    got = {(r.county, r.race): (r.estimated_total, r.estimated_total_se) for r in
           estimates.multiplier_expansion(pages, None, codes, "2022-23", 2021).collect()}
    assert got == {("Alder", "White"): (320.0, 20.0), ("Alder", "Latino"): (80.0, 5.0),
                   ("Birch", "White"): (160.0, 10.0), ("Westmarch", "White"): (800.0, 50.0),
                   ("Westmarch", "Latino"): (3600.0, 225.0)}
