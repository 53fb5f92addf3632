"""Incremental builds of the panels as yearly files and report pages land.

Each job is a Structured Streaming query over a landing folder (or glob) of Parquet files:

* progress (which files were read) and operator state (keys already seen, best page per key)
  live in the checkpoint folder, so a stopped job restarts where it left off;
* repeats are dropped by streaming de-duplication on the row's identifying columns; its
  state is partitioned across executors and kept in RocksDB, so it holds far more keys than
  fit in memory;
* sinks are exactly-once: the file sink commits each micro-batch through its metadata log,
  and ``foreachBatch`` writers overwrite a folder named after the batch id, so a batch that is
  replayed after a failure replaces its own output instead of adding to it.

Jobs run with ``availableNow`` by default (process what has landed, then stop); pass a
processing-time trigger to keep them running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civitas.functions.text import parse_count
from civitas.operators.html_tables import cell_text, data_rows
from civitas.plans import reports, schools
from civitas.session import checkpoint_dir
from civitas.sources.tables import ABSENTEEISM, ENROLLMENT, REPORT_PAGES

PANEL_COLUMNS = ["academic_year", "cds_code", "county_code", "district_code", "school_code",
                 "county_name", "district_name", "school_name", "charter_school",
                 "reporting_category", "eligible", "chronic"]


def _read_landing(spark: SparkSession, schema, landing: str) -> DataFrame:
    """Stream of the Parquet files under ``landing``, sub-folders included (yearly drops
    often land in folders of their own)."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, **sink) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if "foreach_batch" in sink:
        return writer.foreachBatch(sink["foreach_batch"]).outputMode(
            sink.get("mode", "append")).start()
    return writer.format("parquet").outputMode("append").start(sink["path"])


# ---------------------------------------------------------------------------------------
# Absenteeism panel
# ---------------------------------------------------------------------------------------

def absenteeism_panel_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Append distinct school-level absenteeism rows to the panel at ``output``."""
    src = _read_landing(spark, ABSENTEEISM, landing)
    rows = src.filter(F.col("aggregate_level") == "S").dropDuplicates(schools.ABSENTEEISM_KEYS)
    cat = F.col("reporting_category")
    panel = rows.select(
        "academic_year",
        schools.school_cds("county_code", "district_code", "school_code").alias("cds_code"),
        "county_code", "district_code", "school_code", "county_name", "district_name",
        "school_name", "charter_school",
        F.when(cat == "GRK", F.lit("GRKN")).otherwise(cat).alias("reporting_category"),
        F.col("eligible_cumulative_enrollment").alias("eligible"),
        F.col("chronic_absenteeism_count").alias("chronic"))
    return _start(panel, checkpoint, trigger, path=output)


def read_absenteeism_panel(spark: SparkSession, output: str) -> DataFrame:
    """The panel rows written by the absenteeism stream."""
    return spark.read.parquet(output).select(*PANEL_COLUMNS)


# ---------------------------------------------------------------------------------------
# Enrollment panel with running totals
# ---------------------------------------------------------------------------------------

def enrollment_panel_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Append distinct enrollment rows to ``output/panel`` and each batch's totals by
    (year, ethnic label) to ``output/totals``; the running totals are the sums of the
    batch totals."""
    src = _read_landing(spark, ENROLLMENT, landing)
    rows = src.dropDuplicates(schools.ENROLLMENT_KEYS).withColumns({
        "year": F.substring("academic_year", 1, 4),
        "ethnic_label": schools.code_label("ethnic", schools.PANEL_ETHNIC_LABELS)})

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/panel/batch={batch_id}")
        batch.groupBy("year", "ethnic_label").agg(F.sum("enr_total").alias("count")).write.mode(
            "overwrite").parquet(f"{output}/totals/batch={batch_id}")

    return _start(rows, checkpoint, trigger, foreach_batch=write_batch)


def read_enrollment_totals(spark: SparkSession, output: str) -> DataFrame:
    """Running enrollment totals per (year, ethnic label)."""
    t = spark.read.parquet(f"{output}/totals")
    return t.groupBy("year", "ethnic_label").agg(F.sum("count").cast("long").alias("count"))


# ---------------------------------------------------------------------------------------
# Report pages: latest usable figures per page key
# ---------------------------------------------------------------------------------------

PAGE_KEYS = ["cds", "level", "year"]


def report_pages_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest usable page per (cds, level, year) as pages land.

    A streaming aggregation holds the best page of every key in its state; each micro-batch
    emits only the keys it changed, written to ``output/batch=<id>``.
    """
    src = _read_landing(spark, REPORT_PAGES, landing)
    parsed = reports.parsed_pages(src).filter(F.col("reason").isNull())
    cells = F.col("race_cells")
    rows = F.transform(data_rows(cells), lambda r: F.struct(
        cell_text(cells, r, 1).alias("label"),
        parse_count(cell_text(cells, r, 3)).alias("students")))
    pages = parsed.select(*PAGE_KEYS, "page_id", "fetched_at", rows.alias("rows"))
    best = pages.groupBy(*PAGE_KEYS).agg(F.max_by(
        F.struct("page_id", "fetched_at", "rows"), F.struct("fetched_at", "page_id")).alias("best"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(*PAGE_KEYS, "best.*").write.mode("overwrite").parquet(
            f"{output}/batch={batch_id}")

    return _start(best, checkpoint, trigger, foreach_batch=write_batch, mode="update")


def read_latest_pages(spark: SparkSession, output: str) -> DataFrame:
    """One row per data row of the latest usable page of every key."""
    log = spark.read.parquet(output)
    latest = log.groupBy(*PAGE_KEYS).agg(F.max_by(
        F.struct("page_id", "fetched_at", "rows"), F.struct("fetched_at", "page_id")).alias("b"))
    return latest.select(*PAGE_KEYS, "b.page_id", "b.fetched_at", F.explode("b.rows").alias("r")
                         ).select(*PAGE_KEYS, "r.label", "r.students", "page_id", "fetched_at")


# ---------------------------------------------------------------------------------------
# Run to completion
# ---------------------------------------------------------------------------------------

def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output and checkpoint under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def run_available(job, spark: SparkSession, landing: str, output: str, checkpoint: str) -> None:
    """Process everything that has landed, then stop."""
    query = job(spark, landing, output, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _table_glob(root: str, name: str) -> str:
    # A glob (not a file path) lets the file source treat the stored table as landed files.
    return f"{root.rstrip('/')}/{name}.parque[t]"


def absenteeism_panel_from_table(spark: SparkSession, root: str) -> DataFrame:
    """Run the absenteeism stream over a stored table in a fresh run folder."""
    run = run_folder(spark, "absenteeism_panel")
    run_available(absenteeism_panel_stream, spark, _table_glob(root, "absenteeism"),
                  f"{run}/out", f"{run}/checkpoint")
    return read_absenteeism_panel(spark, f"{run}/out")


def enrollment_totals_from_table(spark: SparkSession, root: str) -> DataFrame:
    """Run the enrollment stream over a stored table in a fresh run folder."""
    run = run_folder(spark, "enrollment_panel")
    run_available(enrollment_panel_stream, spark, _table_glob(root, "enrollment"),
                  f"{run}/out", f"{run}/checkpoint")
    return read_enrollment_totals(spark, f"{run}/out")


def latest_pages_from_table(spark: SparkSession, root: str) -> DataFrame:
    """Run the page stream over a stored table in a fresh run folder."""
    run = run_folder(spark, "report_pages")
    run_available(report_pages_stream, spark, _table_glob(root, "report_pages"),
                  f"{run}/out", f"{run}/checkpoint")
    return read_latest_pages(spark, f"{run}/out")
