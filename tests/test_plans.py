"""Physical plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from civitas import queries
from tests.conftest import scale_dir


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.fixture(scope="module")
def root():
    return scale_dir("sf0.001")


def test_school_rows_filter_reaches_the_scan(spark, root):
    plan = _plan(queries.absenteeism_by_race(spark, root))
    assert "PushedFilters: [IsNotNull(aggregate_level), EqualTo(aggregate_level,S)" in plan


def test_median_scan_reads_only_needed_columns(spark, root):
    plan = _plan(queries.area_median_rent(spark, root))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for s in schemas:
        cols = {c.split(":")[0] for c in s.split(",")}
        assert cols <= {"serial", "pernum", "statefip", "puma", "hhwt", "rentgrs", "ownershp",
                        "bedrooms", "kitchen", "plumbing"}


def test_survey_estimates_stay_on_the_jvm(spark, root):
    for name in ("doubled_up_totals", "student_multipliers", "doubled_up_flags",
                 "doubled_up_totals_replicate_se", "absenteeism_by_district"):
        plan = _plan(getattr(queries, name)(spark, root))
        assert "EvalPython" not in plan, name


@pytest.mark.parametrize("name", ["doubled_up_totals_replicate_se", "student_multipliers_replicate_se"])
def test_replicate_weights_are_summed_where_they_are_read(spark, root, name):
    plan = _plan(getattr(queries, name)(spark, root))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffled and not any("repwtp" in columns for columns in shuffled)


@pytest.mark.parametrize("name", ["homeless_estimates", "district_broadband", "enrollment_panel",
                                  "county_year_profile", "doubled_up_totals"])
def test_no_cartesian_or_nested_loop_joins(spark, root, name):
    plan = _plan(getattr(queries, name)(spark, root))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_overlay_has_no_spatial_predicate_join(spark, root):
    plan = _plan(queries.district_coverage_pairs(spark, root))
    joins = re.findall(r"(\w+Join)\b", plan)
    assert joins and all(j in ("BroadcastHashJoin", "SortMergeJoin", "ShuffledHashJoin")
                         for j in joins)
