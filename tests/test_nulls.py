"""Missing values and designs of one person in estimates and histograms."""

from __future__ import annotations

from civitas.operators.stats import histogram
from civitas.operators.survey import SurveyDesign
from civitas.plans.estimates import homeless_estimates_moe
from civitas.plans.schools import absenteeism_by_charter
from civitas.sources.tables import SCHEMAS


def test_null_group_keeps_its_counts(spark):
    values = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 1.0)], "g string, v double")
    got = {(r.g, r.bin): r.n for r in histogram(values, "v", ["g"], bins=2).collect()}
    assert got == {(None, 0): 1, (None, 1): 1, ("a", 0): 1, ("a", 1): 0}


def test_one_person_has_no_standard_error(spark):
    persons = spark.createDataFrame([(1, 5, 1)], "k int, w int, y int")
    design = SurveyDesign(persons, weight="w")
    total = design.total(persons.y, by=["k"]).first().asDict()
    ratio = design.ratio(persons.y, persons.y, by=["k"]).first().asDict()
    assert total["se"] is None and ratio["se"] is None


def test_missing_estimates_have_no_bounds(spark):
    rows = spark.createDataFrame(
        [("a", "x", None, 2.0, 10.0, None), ("a", "y", 10.0, 2.0, 1.0, 4.0)],
        "county string, race string, estimated_total double, estimated_total_se double, "
        "doubledup double, doubledup_se double")
    missing, known = homeless_estimates_moe(rows).orderBy("race").collect()
    assert missing.estimated_lower is None and missing.doubledup_lower is None
    assert abs(known.estimated_lower - 6.71) < 1e-9 and known.doubledup_lower == 0.0


def test_charter_rates_pool_the_schools(spark):
    schema = SCHEMAS["absenteeism"]

    def row(**values):
        base = {"academic_year": "2018-19", "aggregate_level": "S", "county_code": 1,
                "district_code": 2, "reporting_category": "TA"}
        return tuple({**{f.name: None for f in schema}, **base, **values}[f.name] for f in schema)

    counts = [f.name for f in schema if "chronic" in f.name and "count" in f.name][0]
    eligible = [f.name for f in schema if "eligible" in f.name][0]
    rows = [row(school_code=k, charter_school=c, **{counts: n, eligible: e})
            for k, (c, n, e) in enumerate([("Y", 1, 10), ("Y", 3, 10), ("N", None, 5), ("N", 2, 5)])]
    got = {r.charter_school: (r.chronic, r.eligible, r.rate)
           for r in absenteeism_by_charter(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"Y": (4, 20, 0.2), "N": (2, 10, 0.2)}
