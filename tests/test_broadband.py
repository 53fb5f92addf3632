"""Broadband tables on a few made-up squares, with values worked out by hand."""

from __future__ import annotations

import math

import pytest

from civitas.functions.geometry import EARTH_RADIUS
from civitas.plans import broadband
from civitas.sources.tables import SCHEMAS

DEGREE = EARTH_RADIUS * math.pi / 180


def _north(latitude):
    return EARTH_RADIUS * math.log(math.tan(math.pi / 4 + math.radians(latitude) / 2))


def _square(x0, y0, x1, y1):
    return [[[{"x": float(x), "y": float(y)} for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1))]]]


def _area(x0, y0, x1, y1):
    return (x1 - x0) * DEGREE * (_north(y1) - _north(y0))


@pytest.fixture(scope="module")
def tables(spark):
    """Two districts side by side and one far away; coverage given in degrees."""
    districts = [(code, code, 1, _square(x0 * DEGREE, 0, x1 * DEGREE, _north(1))) for code, x0, x1 in
                 (("0100001", 0, 1), ("0100002", 1, 2), ("0100003", 50, 51))]
    coverage = [(1, 10, "Ten", 50, 100.0, 10.0, _square(0, 0, 0.5, 1)),
                (2, 10, "Ten", 50, 40.0, 4.0, _square(0.25, 0, 1.25, 1)),
                (2, 10, "Ten", 50, 40.0, 4.0, _square(0.25, 0, 1.25, 1)),
                (3, 20, "Twenty", 50, 10.0, None, _square(1.5, 0, 2.5, 1)),
                (4, 30, "Thirty", 50, 25.0, 3.0, _square(0.3, 0.2, 0.4, 0.4)),
                (5, 30, "Thirty", 50, 1000.0, 1000.0, _square(9, 9, 10, 10)),
                (6, 30, "Thirty", 50, 1000.0, 1000.0, _square(2, 0, 3, 1))]
    return (spark.createDataFrame(districts, SCHEMAS["district_areas"]),
            spark.createDataFrame(coverage, SCHEMAS["broadband_coverage"]))


def test_overlay_and_touching(tables):
    got = {(r.cd_code[-1], r.feature_id): r.overlap_area
           for r in broadband.district_coverage_overlay(*tables).collect()}
    assert got == pytest.approx({
        ("1", 1): _area(0, 0, 0.5, 1), ("1", 2): _area(0.25, 0, 1, 1), ("2", 2): _area(1, 0, 1.25, 1),
        ("2", 3): _area(1.5, 0, 2, 1), ("1", 4): _area(0.3, 0.2, 0.4, 0.4)})
    touching = broadband.district_coverage_pairs(*tables).filter("touch_only").collect()
    assert [(r.cd_code, r.feature_id) for r in touching] == [("0100002", 6)]
    assert [(r.feature_id, r.provider_id) for r in broadband.coverage_without_district(*tables).collect()] == [(5, 30)]


def test_speeds_are_weighted_by_covered_area(tables):
    got = {r.cd_code: r for r in broadband.district_broadband(*tables).collect()}
    assert got.keys() == {"0100001", "0100002"}
    a, b, c = _area(0, 0, 0.5, 1), _area(0.25, 0, 1, 1), _area(0.3, 0.2, 0.4, 0.4)
    first, second = got["0100001"], got["0100002"]
    assert first.covered_area == pytest.approx(a + b + c)
    assert first.avg_dn == pytest.approx((100 * a + 40 * b + 25 * c) / (a + b + c))
    assert first.avg_up == pytest.approx((10 * a + 4 * b + 3 * c) / (a + b + c))
    assert second.avg_up is None and second.avg_dn == pytest.approx((0.25 * 40 + 0.5 * 10) / 0.75)
    by_provider = {(r.cd_code[-1], r.provider_id): (r.n_features, r.avg_dn)
                   for r in broadband.district_provider_coverage(*tables).collect()}
    assert by_provider == {("1", 10): (2, pytest.approx((100 * a + 40 * b) / (a + b))),
                           ("1", 30): (1, 25.0), ("2", 10): (1, 40.0), ("2", 20): (1, 10.0)}


@pytest.mark.parametrize("cell_size", [20_000.0, 70_000.0])
def test_served_area_counts_overlaps_once(tables, cell_size):
    got = {r.cd_code[-1]: r for r in broadband.district_served_area(*tables, cell_size=cell_size).collect()}
    assert got["1"].served_share == pytest.approx(1) and got["1"].served_area <= got["1"].area
    assert got["2"].served_area == pytest.approx(_area(1, 0, 1.25, 1))
    assert got["3"].served_area == got["3"].served_share == 0


def test_speeds_next_to_absence_rates(spark, tables):
    columns = SCHEMAS["absenteeism"].fieldNames()
    row = {"academic_year": "2020-21", "aggregate_level": "S", "county_code": 1, "district_code": 2,
           "school_code": 7, "county_name": "A", "reporting_category": "TA", "charter_school": "No",
           "eligible_cumulative_enrollment": 40, "chronic_absenteeism_count": 10}
    absenteeism = spark.createDataFrame([tuple(row.get(c) for c in columns)], SCHEMAS["absenteeism"])
    got = broadband.district_broadband_absence(*tables, absenteeism).collect()
    assert [(r.cd_code, r.academic_year, r.absence_rate) for r in got] == [("0100002", "2020-21", 0.25)]
