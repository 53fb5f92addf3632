"""Load checks and validation reports over the raw input tables.

Each report is a handful of aggregates; rows are never collected.  Checks that need a
per-household or per-person view (repeats, household sizes) first reduce the table to one
row per key with map-side combine, so repeated keys do not pile up in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INPUT_TABLES = ["persons", "county_codes", "census_population", "report_pages", "enrollment",
                "absenteeism", "district_areas", "broadband_coverage"]
N_REPLICATES = 80


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Column count, row count and column names of every input table."""
    rows = []
    for name, df in tables.items():
        cols = df.columns
        rows.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.lit(len(cols)).alias("n_columns"),
            "n_rows", F.array(*[F.lit(c) for c in cols]).alias("columns")))
    return reduce(DataFrame.unionByName, rows)


def persons_quality_check(persons: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Stored rows failing each structural rule of the person microdata, one row per check."""
    c = F.col
    codes = county_codes.select("statefip", "countyfip", F.lit(True).alias("_known"))
    rows = persons.join(codes, ["statefip", "countyfip"], "left")
    numprec = c("numprec")
    row_checks = rows.agg(
        F.count(F.when((c("pernum") < 1) | (c("pernum") > numprec), 1)).alias("pernum_range"),
        F.count(F.when(~(c("momloc").between(0, numprec) & c("poploc").between(0, numprec)
                         & c("sploc").between(0, numprec)), 1)).alias("locator_range"),
        F.count(F.when((c("countyfip") != 0) & c("_known").isNull(), 1)).alias("unknown_county"),
        F.count(F.when(F.coalesce(F.size("repwtp"), F.lit(-1)) != N_REPLICATES, 1)).alias(
            "replicate_count"),
        F.count(F.when((c("perwt") < 1) | (c("hhwt") < 1), 1)).alias("weight_range"))

    per_pair = persons.groupBy("serial", "pernum").agg(F.count(F.lit(1)).alias("copies"))
    repeated = per_pair.agg(F.sum(c("copies") - 1).alias("repeated_person"))
    per_serial = per_pair.groupBy("serial").agg(F.count(F.lit(1)).alias("n_members"))
    per_size = persons.groupBy("serial", "numprec").agg(F.count(F.lit(1)).alias("rows"))
    size = per_size.join(per_serial, "serial").agg(
        F.sum(F.when(c("numprec") != c("n_members"), c("rows")).otherwise(F.lit(0))).alias(
            "household_size"))

    def long(df, names):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("check_name"),
                     F.coalesce(F.col(n), F.lit(0)).cast("long").alias("n_rows"))
            for n in names])).alias("_c")).select("_c.*")

    return (long(repeated, ["repeated_person"])
            .unionByName(long(row_checks, ["pernum_range", "locator_range"]))
            .unionByName(long(size, ["household_size"]))
            .unionByName(long(row_checks, ["unknown_county", "replicate_count",
                                           "weight_range"])))


def survey_design_summary(persons: DataFrame) -> DataFrame:
    """Persons, households, weight totals and repeated rows per sample year."""
    per_person = persons.groupBy("year", "serial", "pernum").agg(
        F.count(F.lit(1)).alias("copies"), F.max("perwt").alias("perwt"),
        F.max("hhwt").alias("hhwt"), F.max(F.size("repwtp")).alias("n_rep"))
    agg = per_person.groupBy("year").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_persons"),
        F.count_distinct("serial").alias("n_households"),
        F.sum("perwt").alias("person_weight"),
        F.sum(F.when(F.col("pernum") == 1, F.col("hhwt"))).alias("household_weight"),
        F.max("n_rep").alias("n_replicates"))
    return agg.select("year", F.col("n_rows").cast("long"), F.col("n_persons").cast("long"),
                      (F.col("n_rows") - F.col("n_persons")).cast("long").alias("n_repeated"),
                      F.col("n_households").cast("long"),
                      F.col("person_weight").cast("long"),
                      F.coalesce(F.col("household_weight"), F.lit(0)).cast("long").alias(
                          "household_weight"),
                      F.col("n_replicates").cast("int"))
