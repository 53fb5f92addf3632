"""Incremental builds: stop, land more files, restart; the result equals the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from civitas.plans import reports, schools
from civitas.sources.tables import read_table
from civitas.streaming import panels
from tests.conftest import scale_dir


def _land(df, folder, name):
    df.write.mode("overwrite").parquet(os.path.join(folder, name))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def test_absenteeism_panel_resumes_without_loss_or_duplicates(spark):
    src = read_table(spark, scale_dir("odd"), "absenteeism")
    run = tempfile.mkdtemp(prefix="stream-")
    landing, out, ck = (os.path.join(run, p) for p in ("landing", "out", "checkpoint"))
    years = [r.academic_year for r in src.select("academic_year").distinct().collect()]
    _land(src.filter(F.col("academic_year") == years[0]), landing, "part1")
    panels.run_available(panels.absenteeism_panel_stream, spark, landing, out, ck)
    # More years land, and the first year's rows arrive again.
    _land(src.filter(F.col("academic_year") != years[0]), landing, "part2")
    _land(src.filter(F.col("academic_year") == years[0]), landing, "part3")
    panels.run_available(panels.absenteeism_panel_stream, spark, landing, out, ck)
    got = panels.read_absenteeism_panel(spark, out)
    assert _sorted(got) == _sorted(schools.absenteeism_panel(src))


def test_enrollment_totals_resume(spark):
    src = read_table(spark, scale_dir("odd"), "enrollment")
    run = tempfile.mkdtemp(prefix="stream-")
    landing, out, ck = (os.path.join(run, p) for p in ("landing", "out", "checkpoint"))
    a, b = src.randomSplit([0.5, 0.5], seed=3)
    _land(a, landing, "part1")
    panels.run_available(panels.enrollment_panel_stream, spark, landing, out, ck)
    _land(b, landing, "part2")
    _land(a.limit(50), landing, "part3")
    panels.run_available(panels.enrollment_panel_stream, spark, landing, out, ck)
    got = panels.read_enrollment_totals(spark, out)
    assert _sorted(got) == _sorted(schools.enrollment_by_race(src))


def test_report_pages_keep_latest_usable_fetch(spark):
    src = read_table(spark, scale_dir("odd"), "report_pages")
    run = tempfile.mkdtemp(prefix="stream-")
    landing, out, ck = (os.path.join(run, p) for p in ("landing", "out", "checkpoint"))
    # Newer fetches land first, older ones later: the result must not depend on the order.
    cut = src.selectExpr("percentile_approx(page_id, 0.5)").first()[0]
    _land(src.filter(F.col("page_id") > cut), landing, "part1")
    panels.run_available(panels.report_pages_stream, spark, landing, out, ck)
    _land(src.filter(F.col("page_id") <= cut), landing, "part2")
    panels.run_available(panels.report_pages_stream, spark, landing, out, ck)
    got = panels.read_latest_pages(spark, out)
    chosen = reports.latest_usable(reports.parsed_pages(src))
    expected = chosen.select("cds", "level", "year", "page_id")
    assert _sorted(got.select("cds", "level", "year", "page_id").distinct()) == _sorted(expected)
