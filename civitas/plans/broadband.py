"""Broadband coverage overlaid on school districts.

Coverage areas arrive in longitude/latitude and are brought into the districts' Web Mercator
metres vertex by vertex.  District-coverage pairs come from the grid join of
``operators.spatial``; area-weighted speeds divide by the *covered* area (overlapping
coverage areas each count in full), not by the district's area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.functions import geometry as geo
from civitas.functions.expressions import ratio, strict_sum
from civitas.operators.regression import clustered_regression
from civitas.operators.spatial import AREA_EPS, overlay_pairs, union_overlay
from civitas.session import stored
from civitas.sources.layers import read_window, write_layer

# Grid cell for the candidate join, in metres.  Coverage areas are small next to districts,
# so a cell somewhat larger than a typical coverage area keeps most areas in one cell while a
# district spans a bounded number of cells.
CELL_SIZE = 20_000.0

# Advertised speeds, in Mbps, from which a place counts as served.
SERVED_DOWN, SERVED_UP = 25.0, 3.0

# A map window in degrees: west, south, east, north.
WINDOW = (-116.5, 37.6, -116.0, 38.1)

COVERAGE_COLUMNS = ["feature_id", "provider_id", "tech_code", "max_ad_down", "max_ad_up"]

# Ethnic code of Latino students in the enrollment files.
LATINO = 5


def district_area(districts: DataFrame) -> DataFrame:
    """Planar area of each district net of holes, with polygon and hole counts."""
    return districts.select("cd_code", geo.geometry_area("geometry").alias("area"),
                            geo.n_polygons("geometry").alias("n_polygons"),
                            geo.n_holes("geometry").alias("n_holes"))


def coverage_reproject(coverage: DataFrame) -> DataFrame:
    """Distinct coverage areas with geometry in Web Mercator metres."""
    c = coverage.dropDuplicates(["feature_id"])
    return c.select(*COVERAGE_COLUMNS, "provider_name",
                    geo.lonlat_to_web_mercator("geometry").alias("geometry"))


def coverage_in_window(coverage: DataFrame, path: str, window: tuple[float, ...] = WINDOW) -> DataFrame:
    """Store the coverage layer at ``path`` with neighbours together, and read the areas that meet a
    window from it."""
    write_layer(coverage.dropDuplicates(["feature_id"]), path)
    return read_window(coverage.sparkSession, path, window).select(
        "feature_id", "provider_id", "provider_name", "tech_code", "max_ad_down", "max_ad_up")


def _pairs(districts: DataFrame, coverage: DataFrame, cell_size: float) -> DataFrame:
    cov = coverage_reproject(coverage)
    return overlay_pairs(districts.select("cd_code", "geometry"), "cd_code",
                         cov.select("feature_id", "geometry"), "feature_id", cell_size)


def district_coverage_pairs(districts: DataFrame, coverage: DataFrame,
                            cell_size: float = CELL_SIZE) -> DataFrame:
    """Every (district, coverage area) pair whose closed regions share a point."""
    p = _pairs(districts, coverage, cell_size).filter(F.col("intersects"))
    return p.select("cd_code", "feature_id",
                    (F.col("overlap_area") <= AREA_EPS).alias("touch_only"))


def _overlay_pieces(districts: DataFrame, coverage: DataFrame, cell_size: float) -> DataFrame:
    p = _pairs(districts, coverage, cell_size).filter(F.col("overlap_area") > AREA_EPS)
    speeds = coverage.dropDuplicates(["feature_id"]).select("feature_id", "max_ad_down",
                                                            "max_ad_up", "provider_id",
                                                            "provider_name")
    return p.join(speeds, "feature_id").select(
        "cd_code", "feature_id", "overlap_area", "max_ad_down", "max_ad_up", "provider_id",
        "provider_name")


def district_coverage_overlay(districts: DataFrame, coverage: DataFrame,
                              cell_size: float = CELL_SIZE) -> DataFrame:
    """Area of every positive-area overlap of a district and a coverage area, with speeds."""
    return _overlay_pieces(districts, coverage, cell_size).select(
        "cd_code", "feature_id", "overlap_area", "max_ad_down", "max_ad_up")


def district_served_area(districts: DataFrame, coverage: DataFrame, min_down: float = SERVED_DOWN,
                         min_up: float = SERVED_UP, cell_size: float = CELL_SIZE) -> DataFrame:
    """Area and share of every district where some provider advertises at least the given speeds (Mbps).

    Overlapping coverage counts once; districts without any have a served area of 0.
    """
    fast = coverage_reproject(coverage.filter(
        (F.col("max_ad_down") >= min_down) & (F.col("max_ad_up") >= min_up)))
    served = union_overlay(districts.select("cd_code", "geometry"), "cd_code",
                           fast.select("feature_id", "geometry"), "feature_id", cell_size)
    area = F.col("covered_area")
    out = district_area(districts).select("cd_code", "area").join(served, "cd_code", "left").select(
        "cd_code", "area", F.when(area >= 1, F.least(area, "area")).otherwise(0.0).alias("served_area"))
    return out.withColumn("served_share", F.when(F.col("area") != 0, F.col("served_area") / F.col("area")))


def district_broadband(districts: DataFrame, coverage: DataFrame,
                       cell_size: float = CELL_SIZE) -> DataFrame:
    """Area-weighted advertised speeds per district, joined back to the district layer."""
    pieces = _overlay_pieces(districts, coverage, cell_size)
    a = F.col("overlap_area")
    agg = pieces.groupBy("cd_code").agg(
        F.sum(a).alias("covered_area"),
        F.sum(a * F.col("max_ad_down")).alias("_dn"),
        strict_sum(a * F.col("max_ad_up")).alias("_up"))
    agg = agg.select("cd_code", "covered_area",
                     ratio(F.col("_dn"), F.col("covered_area")).alias("avg_dn"),
                     ratio(F.col("_up"), F.col("covered_area")).alias("avg_up"))
    return districts.select("cd_code", "district_name", "county_number", "geometry").join(
        agg, "cd_code")


def district_provider_coverage(districts: DataFrame, coverage: DataFrame,
                               cell_size: float = CELL_SIZE) -> DataFrame:
    """Covered area and area-weighted download speed per district and provider."""
    pieces = _overlay_pieces(districts, coverage, cell_size)
    a = F.col("overlap_area")
    agg = pieces.groupBy("cd_code", "provider_id").agg(
        F.max("provider_name").alias("provider_name"),
        F.sum(a).alias("covered_area"),
        F.sum(a * F.col("max_ad_down")).alias("_dn"),
        F.count_distinct("feature_id").alias("n_features"))
    return agg.select("cd_code", "provider_id", "provider_name", "covered_area",
                      ratio(F.col("_dn"), F.col("covered_area")).alias("avg_dn"),
                      F.col("n_features").cast("long"))


def coverage_without_district(districts: DataFrame, coverage: DataFrame,
                              cell_size: float = CELL_SIZE) -> DataFrame:
    """Coverage areas that meet no district, with their projected area."""
    cov = coverage_reproject(coverage)
    hit = district_coverage_pairs(districts, coverage, cell_size).select("feature_id")
    lone = cov.join(hit, "feature_id", "left_anti")
    return lone.select("feature_id", "provider_id",
                       geo.geometry_area("geometry").alias("area"))


def geometry_quality_check(districts: DataFrame, coverage: DataFrame) -> DataFrame:
    """Rows with at least one failing ring, per layer and check (eight rows)."""
    def checks(df, layer, max_x, max_y):
        g = F.col("geometry")
        return df.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in [
            ("open_ring", geo.any_ring_open(g)),
            ("degenerate_ring", geo.any_ring_degenerate(g)),
            ("clockwise_shell", geo.any_shell_clockwise(g)),
            ("out_of_range", geo.any_point_outside(g, max_x, max_y))]]).select(
            F.explode(F.array(*[F.struct(F.lit(layer).alias("layer"), F.lit(n).alias(
                "check_name"), F.col(n).cast("long").alias("n_rows")) for n in (
                "open_ring", "degenerate_ring", "clockwise_shell", "out_of_range")])).alias("c")
        ).select("c.*")

    d = checks(districts, "district_areas", geo.MERCATOR_MAX, geo.MERCATOR_MAX)
    c = checks(coverage, "broadband_coverage", 180.0, geo.MERCATOR_MAX_LAT)
    return d.unionByName(c)


def district_broadband_absence(districts: DataFrame, coverage: DataFrame,
                               absenteeism: DataFrame, cell_size: float = CELL_SIZE
                               ) -> DataFrame:
    """District speeds next to the district's chronic absenteeism rate per year."""
    from civitas.plans.schools import absenteeism_by_district
    bb = district_broadband(districts, coverage, cell_size).select("cd_code", "avg_dn", "avg_up")
    ab = absenteeism_by_district(absenteeism).select(
        "cd_code", "academic_year", F.col("rate").alias("absence_rate"))
    return bb.join(ab, "cd_code").select("cd_code", "academic_year", "avg_dn", "avg_up",
                                         "absence_rate")


def district_absence_model(districts: DataFrame, coverage: DataFrame, absenteeism: DataFrame,
                           enrollment: DataFrame, cell_size: float = CELL_SIZE) -> DataFrame:
    """How a district's chronic absenteeism goes with its download speed (per 100 Mbps) and its Latino
    share, each school year with a level of its own.

    Districts count by their students; the years of one district aren't taken as independent.
    """
    from civitas.plans.schools import absenteeism_by_district, distinct_enrollment
    keys = ["cd_code", "academic_year"]
    speeds = district_broadband(districts, coverage, cell_size).filter("avg_dn IS NOT NULL").select(
        "cd_code", (F.col("avg_dn") / 100).alias("speed"))
    students = distinct_enrollment(enrollment).groupBy(
        F.substring("cds_code", 1, 7).alias("cd_code"), "academic_year").agg(
        F.sum("enr_total").alias("n"), F.sum(F.when(F.col("ethnic") == LATINO, F.col("enr_total"))).alias("n_latino"))
    shares = students.filter("n > 0").select(*keys, (F.coalesce("n_latino", F.lit(0)) / F.col("n")).alias("latino"))
    rates = absenteeism_by_district(absenteeism).filter("eligible > 0").select(
        *keys, F.col("eligible").cast("double").alias("weight"), (F.col("chronic") / F.col("eligible")).alias("y"))

    def term(name: Column, x: Column) -> Column:
        return F.struct(name.alias("term"), x.alias("x"))

    observations = rates.join(shares, keys).join(speeds, "cd_code").select(
        "cd_code", "weight", "y", F.array(
            term(F.lit("speed"), F.col("speed")), term(F.lit("latino"), F.col("latino")),
            term(F.col("academic_year"), F.lit(1.0))).alias("terms"))
    # The overlay behind the speeds is worked out once for all passes.
    return clustered_regression(stored(observations, "district-years"), "cd_code")
