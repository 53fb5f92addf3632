"""Readers for the input tables, each with a declared schema.

Declaring the schema keeps identifiers as text, avoids a sampling pass for inference and
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_I = T.IntegerType()
_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


POINT = T.StructType([T.StructField("x", _D, True), T.StructField("y", _D, True)])
# A geometry is a list of polygons; a polygon a list of rings (shell first, then holes).
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

PERSONS = _schema(
    [("serial", _L), ("pernum", _I), ("year", _I), ("sample", _I), ("statefip", _I),
     ("countyfip", _I), ("puma", _I), ("hhwt", _L), ("perwt", _L)]
    + [(c, _I) for c in (
        "ownershp", "mortgage", "bedrooms", "kitchen", "plumbing", "rentgrs", "numprec",
        "poverty", "poverty_head", "age", "relate", "related", "sftype", "momloc", "poploc",
        "sploc", "nchild", "momloc_head", "poploc_head", "sploc_head", "nchild_head",
        "gcrespon_head", "age_mom", "age_pop", "related_mom", "related_pop", "race", "hispan")]
    + [("repwtp", T.ArrayType(_I))]
)

COUNTY_CODES = _schema([("countyfip", _I), ("county_number", _I), ("county_name", _S),
                        ("statefip", _I), ("state_name", _S)])

CENSUS_POPULATION = _schema([(c, _S) for c in (
    "label", "total", "white", "black", "aian", "asian", "pacific_islander", "other_race",
    "two_or_more", "latino")])

REPORT_PAGES = _schema([("page_id", _L), ("url", _S), ("cds", _S), ("level", _S), ("year", _S),
                        ("fetched_at", T.TimestampType()), ("http_status", _I), ("html", _S)])

GRADE_COLUMNS = ["kdgn"] + [f"gr_{g}" for g in range(1, 13)] + ["ungr_elm", "ungr_sec"]

ENROLLMENT = _schema(
    [("academic_year", _S), ("cds_code", _S), ("county", _S), ("district", _S), ("school", _S),
     ("ethnic", _I), ("gender", _S)]
    + [(c, _L) for c in GRADE_COLUMNS] + [("enr_total", _L), ("adult", _L)]
)

ABSENTEEISM = _schema([
    ("academic_year", _S), ("aggregate_level", _S), ("county_code", _I), ("district_code", _I),
    ("school_code", _I), ("county_name", _S), ("district_name", _S), ("school_name", _S),
    ("charter_school", _S), ("reporting_category", _S),
    ("eligible_cumulative_enrollment", _L), ("chronic_absenteeism_count", _L)])

DISTRICT_AREAS = _schema([("cd_code", _S), ("district_name", _S), ("county_number", _I),
                          ("geometry", GEOMETRY)])

BROADBAND_COVERAGE = _schema([("feature_id", _L), ("provider_id", _I), ("provider_name", _S),
                              ("tech_code", _I), ("max_ad_down", _D), ("max_ad_up", _D),
                              ("geometry", GEOMETRY)])

SCHEMAS: dict[str, T.StructType] = {
    "persons": PERSONS,
    "county_codes": COUNTY_CODES,
    "census_population": CENSUS_POPULATION,
    "report_pages": REPORT_PAGES,
    "enrollment": ENROLLMENT,
    "absenteeism": ABSENTEEISM,
    "district_areas": DISTRICT_AREAS,
    "broadband_coverage": BROADBAND_COVERAGE,
}


def table_path(root: str, name: str) -> str:
    """Parquet path of an input table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the input tables under one folder: ``Tables(spark, root).persons``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
