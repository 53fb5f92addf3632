"""Every result table as a function of (spark, folder of input tables).

Each function reads the inputs it needs with declared schemas and returns a lazy DataFrame;
nothing is collected.  Parameters (report year, national rent, grid size) keep their
documented defaults here; call the ``plans`` functions directly to change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from civitas.operators import replication
from civitas.plans import broadband, checks, estimates, housing, reports, schools
from civitas.session import shared_folder
from civitas.sources.tables import Tables, table_path


# -- persons and survey estimates ------------------------------------------------------

def area_median_rent(spark: SparkSession, root: str) -> DataFrame:
    """Household-weighted median gross rent of standard rental units per area."""
    return housing.area_median_rent(Tables(spark, root).persons)


def area_median_rent_interval(spark: SparkSession, root: str) -> DataFrame:
    """Area median rents with a 90 % confidence interval."""
    return housing.area_median_rent_interval(Tables(spark, root).persons)


def area_median_rent_approx(spark: SparkSession, root: str) -> DataFrame:
    """Median rent per area with bounded window sizes, for very large areas."""
    return housing.area_median_rent_approx(Tables(spark, root).persons)


def housing_cost_adjustment(spark: SparkSession, root: str) -> DataFrame:
    """Tenure-specific housing cost factor per person from the area rent."""
    return housing.housing_cost_adjustment(Tables(spark, root).persons)


def adjusted_poverty(spark: SparkSession, root: str) -> DataFrame:
    """Housing-adjusted poverty ratios of person and head, and the low-income flag."""
    return housing.adjusted_poverty(Tables(spark, root).persons)


def household_relationship_flags(spark: SparkSession, root: str) -> DataFrame:
    """Overcrowding and the seven living-arrangement rules per person."""
    return housing.household_relationship_flags(Tables(spark, root).persons)


def demographic_recode(spark: SparkSession, root: str) -> DataFrame:
    """Race group (Hispanic origin first) and school-age flag per person."""
    return housing.demographic_recode(Tables(spark, root).persons)


def doubled_up_flags(spark: SparkSession, root: str) -> DataFrame:
    """The classified person table: race group, school age, poverty, rules, doubled up."""
    return housing.doubled_up_flags(Tables(spark, root).persons)


def doubled_up_rule_totals(spark: SparkSession, root: str) -> DataFrame:
    """Weighted people under each doubled-up rule per year, with SE."""
    return housing.doubled_up_rule_totals(Tables(spark, root).persons)


def doubled_up_totals(spark: SparkSession, root: str) -> DataFrame:
    """Weighted doubled-up people by county and race group, plus state rows, with SE."""
    t = Tables(spark, root)
    return housing.doubled_up_totals(t.persons, t.county_codes)


def doubled_up_totals_all_counties(spark: SparkSession, root: str) -> DataFrame:
    """Doubled-up people by race group for every county, adding up to the state."""
    t = Tables(spark, root)
    return estimates.doubled_up_totals_all_counties(t.persons, t.census_population, t.county_codes)


def doubled_up_students_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Weighted doubled-up school-age children by county and race group, with SE."""
    t = Tables(spark, root)
    return housing.doubled_up_students_by_county(t.persons, t.county_codes)


def doubled_up_totals_replicate_se(spark: SparkSession, root: str) -> DataFrame:
    """Doubled-up totals with replicate-weight standard errors."""
    t = Tables(spark, root)
    return housing.doubled_up_totals_replicate_se(t.persons, t.county_codes)


def doubled_up_se_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Standard errors of the doubled-up totals by persons, households and replicate weights."""
    t = Tables(spark, root)
    return housing.doubled_up_se_comparison(t.persons, t.county_codes)


def household_replicate_factors(spark: SparkSession, root: str) -> DataFrame:
    """Replicate factors per household, by successive differences."""
    return replication.household_factors(Tables(spark, root).persons)


def doubled_up_totals_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Weighted doubled-up totals per sub-county area, with SE."""
    return housing.doubled_up_totals_by_area(Tables(spark, root).persons)


def student_multipliers(spark: SparkSession, root: str) -> DataFrame:
    """Doubled-up people per doubled-up school-age child by race group, with SE."""
    return housing.student_multipliers(Tables(spark, root).persons)


def multiplier_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Statewide multipliers under a range of national rents."""
    return housing.multiplier_sensitivity(Tables(spark, root).persons)


def student_multipliers_replicate_se(spark: SparkSession, root: str) -> DataFrame:
    """Statewide multipliers with replicate-weight standard errors."""
    return housing.student_multipliers_replicate_se(Tables(spark, root).persons)


def county_multiplier_check(spark: SparkSession, root: str) -> DataFrame:
    """The multiplier per identified county and race group, for review."""
    return housing.county_multiplier_check(Tables(spark, root).persons)


def county_multipliers_small_area(spark: SparkSession, root: str) -> DataFrame:
    """A usable multiplier for every county and race group, drawn towards the statewide one."""
    t = Tables(spark, root)
    return housing.county_multipliers_small_area(t.persons, t.county_codes)


def adjusted_poverty_rate_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Share of people below the adjusted poverty line per county, with SE."""
    return housing.adjusted_poverty_rate_by_county(Tables(spark, root).persons)


def overcrowding_rate_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Share of people in overcrowded housing per county, with SE."""
    return housing.overcrowding_rate_by_county(Tables(spark, root).persons)


def doubled_up_rate_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Share of people doubled up per county and race group, with SE."""
    return housing.doubled_up_rate_by_county(Tables(spark, root).persons)


def survey_design_summary(spark: SparkSession, root: str) -> DataFrame:
    """Persons, households, weights and repeated rows per sample year."""
    return checks.survey_design_summary(Tables(spark, root).persons)


def persons_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """Person rows failing each structural rule, one row per check."""
    t = Tables(spark, root)
    return checks.persons_quality_check(t.persons, t.county_codes)


# -- report pages ------------------------------------------------------------------------

def html_table_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of every identified HTML table in the landed pages."""
    return reports.html_table_cells(Tables(spark, root).report_pages)


def page_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Fetches that cannot be parsed into counts, with the reason."""
    return reports.page_quarantine(Tables(spark, root).report_pages)


def report_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Expected state and county pages per year against what has landed."""
    return reports.report_manifest(Tables(spark, root).report_pages)


def homeless_counts_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Homeless students by race per place and year, from the latest usable pages."""
    t = Tables(spark, root)
    return reports.homeless_counts_from_pages(t.report_pages, t.county_codes)


def dwelling_counts_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Dwelling-type cells of each race row of the latest pages, as text."""
    t = Tables(spark, root)
    return reports.dwelling_counts_from_pages(t.report_pages, t.county_codes)


def dwelling_type_shares(spark: SparkSession, root: str) -> DataFrame:
    """Homeless students by dwelling type per place and year, with shares."""
    t = Tables(spark, root)
    return reports.dwelling_type_shares(t.report_pages, t.county_codes)


def school_homeless_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each school's enrollment that was homeless, per year."""
    return reports.school_homeless_rate(Tables(spark, root).report_pages)


def homeless_share_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Latino share of homeless students per county and year."""
    t = Tables(spark, root)
    return reports.homeless_share_by_county(t.report_pages, t.county_codes)


def homeless_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Statewide Latino percentage of homeless students per year."""
    t = Tables(spark, root)
    return reports.homeless_share_by_year(t.report_pages, t.county_codes)


def homeless_count_index(spark: SparkSession, root: str) -> DataFrame:
    """Homeless students per county relative to its earliest year."""
    t = Tables(spark, root)
    return reports.homeless_count_index(t.report_pages, t.county_codes)


# -- estimates ---------------------------------------------------------------------------

def population_long(spark: SparkSession, root: str) -> DataFrame:
    """Census population by county and the seven race groups."""
    t = Tables(spark, root)
    return estimates.population_long(t.census_population, t.county_codes)


def student_counts_long(spark: SparkSession, root: str) -> DataFrame:
    """Homeless students of one report year by place and race group."""
    t = Tables(spark, root)
    return estimates.student_counts_long(t.report_pages, t.county_codes)


def multiplier_expansion(spark: SparkSession, root: str) -> DataFrame:
    """Observed homeless students scaled by the multiplier of their race group."""
    t = Tables(spark, root)
    return estimates.multiplier_expansion(t.report_pages, t.persons, t.county_codes)


def homeless_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Estimated homeless people, population and doubled-up counts by county and race."""
    t = Tables(spark, root)
    return estimates.homeless_estimates(t.persons, t.report_pages, t.census_population,
                                        t.county_codes)


def homeless_estimates_county_multipliers(spark: SparkSession, root: str) -> DataFrame:
    """The estimate with each county's own multiplier where the sample supports one."""
    t = Tables(spark, root)
    return estimates.homeless_estimates_county_multipliers(
        t.persons, t.report_pages, t.census_population, t.county_codes)


def doubled_up_identification_gap(spark: SparkSession, root: str) -> DataFrame:
    """Doubled-up schoolchildren estimated from the survey against those schools reported."""
    t = Tables(spark, root)
    return estimates.doubled_up_identification_gap(t.persons, t.report_pages, t.county_codes)


def homeless_estimates_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The county by race estimate for every report year on record."""
    t = Tables(spark, root)
    return estimates.homeless_estimates_by_year(t.persons, t.report_pages,
                                                t.census_population, t.county_codes)


def homeless_estimates_published(spark: SparkSession, root: str) -> DataFrame:
    """The nine published columns of the estimate, in county and race order."""
    return estimates.homeless_estimates_published(homeless_estimates(spark, root))


def homeless_estimates_moe(spark: SparkSession, root: str) -> DataFrame:
    """Estimated homeless and doubled-up counts with 90 % margins of error."""
    return estimates.homeless_estimates_moe(homeless_estimates(spark, root))


def estimate_state_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The state row of the estimate against the sum of its county rows."""
    t = Tables(spark, root)
    return estimates.estimate_state_reconciliation(homeless_estimates(spark, root),
                                                   t.county_codes)


def county_name_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Which normalised place names occur in population, pages and lookup."""
    t = Tables(spark, root)
    return estimates.county_name_reconciliation(t.census_population, t.report_pages,
                                                t.county_codes)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column and row counts of every input table."""
    return checks.table_profile({name: spark.read.parquet(table_path(root, name))
                                 for name in checks.INPUT_TABLES})


# -- schools -----------------------------------------------------------------------------

def enrollment_panel(spark: SparkSession, root: str) -> DataFrame:
    """The stacked enrollment panel with year tag, county and ethnic label."""
    t = Tables(spark, root)
    return schools.enrollment_panel(t.enrollment, t.county_codes)


def school_majority_label(spark: SparkSession, root: str) -> DataFrame:
    """Each school's majority ethnic label in one year, or Mixed."""
    return schools.school_majority_label(Tables(spark, root).enrollment)


def school_majority_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Share of schools per majority label in one year."""
    return schools.school_majority_frequency(Tables(spark, root).enrollment)


def school_majority_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of schools per majority label in every year."""
    return schools.school_majority_by_year(Tables(spark, root).enrollment)


def school_concentration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram over schools of the largest ethnic share."""
    return schools.school_concentration_histogram(Tables(spark, root).enrollment)


def school_share_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per ethnic label, histogram of school shares with shared edges."""
    return schools.school_share_histogram(Tables(spark, root).enrollment)


def enrollment_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Enrollment per year and grade, kindergarten to grade 12."""
    return schools.enrollment_by_grade(Tables(spark, root).enrollment)


def enrollment_by_race(spark: SparkSession, root: str) -> DataFrame:
    """Enrollment per year and ethnic label."""
    return schools.enrollment_by_race(Tables(spark, root).enrollment)


def county_enrollment_index(spark: SparkSession, root: str) -> DataFrame:
    """County enrollment relative to its first year, large counties only."""
    t = Tables(spark, root)
    return schools.county_enrollment_index(t.enrollment, t.county_codes)


def grade_progression_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Students of each grade against the following grade one year later, per county."""
    t = Tables(spark, root)
    return schools.grade_progression_by_county(t.enrollment, t.county_codes)


def county_group_share(spark: SparkSession, root: str) -> DataFrame:
    """Latino share of enrollment per county and year."""
    t = Tables(spark, root)
    return schools.county_group_share(t.enrollment, t.county_codes)


def county_index_with_share(spark: SparkSession, root: str) -> DataFrame:
    """County enrollment index next to the county's Latino share."""
    t = Tables(spark, root)
    return schools.county_index_with_share(t.enrollment, t.county_codes)


def school_segregation_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Ethnic segregation between a county's schools per year, between and within districts."""
    t = Tables(spark, root)
    return schools.school_segregation_by_county(t.enrollment, t.county_codes)


def school_register(spark: SparkSession, root: str) -> DataFrame:
    """Every school with its names and its years in each of the three school sources."""
    t = Tables(spark, root)
    return schools.school_register(t.enrollment, t.absenteeism, t.report_pages)


def enrollment_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Enrollment rows with inconsistent totals, repeats and unknown counties per year."""
    t = Tables(spark, root)
    return schools.enrollment_total_check(t.enrollment, t.county_codes)


def absenteeism_panel(spark: SparkSession, root: str) -> DataFrame:
    """The school-level chronic absenteeism panel with the 14-digit school key."""
    return schools.absenteeism_panel(Tables(spark, root).absenteeism)


def absenteeism_by_race(spark: SparkSession, root: str) -> DataFrame:
    """Statewide chronic absenteeism rate per year and race category."""
    return schools.absenteeism_by_race(Tables(spark, root).absenteeism)


def absenteeism_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Statewide chronic absenteeism rate per year and grade band."""
    return schools.absenteeism_by_grade(Tables(spark, root).absenteeism)


def absenteeism_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Chronic absenteeism rate per county and year, pooled over schools."""
    return schools.absenteeism_by_county(Tables(spark, root).absenteeism)


def absenteeism_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Chronic absenteeism rate per district and year, pooled over schools."""
    return schools.absenteeism_by_district(Tables(spark, root).absenteeism)


def absenteeism_by_charter(spark: SparkSession, root: str) -> DataFrame:
    """Chronic absenteeism rate per year for charter and non-charter schools."""
    return schools.absenteeism_by_charter(Tables(spark, root).absenteeism)


def school_absence_rate_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of school chronic absenteeism rates in one year."""
    return schools.school_absence_rate_histogram(Tables(spark, root).absenteeism)


def school_absence_by_majority_label(spark: SparkSession, root: str) -> DataFrame:
    """Chronic absenteeism of schools grouped by majority label."""
    t = Tables(spark, root)
    return schools.school_absence_by_majority_label(t.enrollment, t.absenteeism)


def absenteeism_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """Repeats, suppressed cells, impossible counts and GRK rows per year."""
    return schools.absenteeism_quality_check(Tables(spark, root).absenteeism)


def county_year_profile(spark: SparkSession, root: str) -> DataFrame:
    """Enrollment, Latino share, absenteeism and homeless students per county and year."""
    t = Tables(spark, root)
    return schools.county_year_profile(t.enrollment, t.absenteeism, t.report_pages,
                                       t.county_codes)


# -- broadband ---------------------------------------------------------------------------

def district_area(spark: SparkSession, root: str) -> DataFrame:
    """Planar area of each district net of holes."""
    return broadband.district_area(Tables(spark, root).district_areas)


def coverage_reproject(spark: SparkSession, root: str) -> DataFrame:
    """Coverage areas in Web Mercator metres."""
    return broadband.coverage_reproject(Tables(spark, root).broadband_coverage).select(
        *broadband.COVERAGE_COLUMNS, "geometry")


def district_coverage_pairs(spark: SparkSession, root: str) -> DataFrame:
    """District and coverage pairs that share at least one point."""
    t = Tables(spark, root)
    return broadband.district_coverage_pairs(t.district_areas, t.broadband_coverage)


def district_coverage_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Area of every positive-area overlap of a district and a coverage area."""
    t = Tables(spark, root)
    return broadband.district_coverage_overlay(t.district_areas, t.broadband_coverage)


def district_served_area(spark: SparkSession, root: str) -> DataFrame:
    """Share of each district's area where some provider advertises broadband speed."""
    t = Tables(spark, root)
    return broadband.district_served_area(t.district_areas, t.broadband_coverage)


def district_broadband(spark: SparkSession, root: str) -> DataFrame:
    """Area-weighted advertised speeds per district."""
    t = Tables(spark, root)
    return broadband.district_broadband(t.district_areas, t.broadband_coverage)


def district_provider_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Covered area and weighted download speed per district and provider."""
    t = Tables(spark, root)
    return broadband.district_provider_coverage(t.district_areas, t.broadband_coverage)


def coverage_without_district(spark: SparkSession, root: str) -> DataFrame:
    """Coverage areas that meet no district."""
    t = Tables(spark, root)
    return broadband.coverage_without_district(t.district_areas, t.broadband_coverage)


def geometry_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows with open, degenerate, clockwise or out-of-range rings per layer."""
    t = Tables(spark, root)
    return broadband.geometry_quality_check(t.district_areas, t.broadband_coverage)


def district_broadband_absence(spark: SparkSession, root: str) -> DataFrame:
    """District speeds next to the district's absenteeism rate per year."""
    t = Tables(spark, root)
    return broadband.district_broadband_absence(t.district_areas, t.broadband_coverage,
                                                t.absenteeism)


def district_absence_model(spark: SparkSession, root: str) -> DataFrame:
    """Regression of district absenteeism on broadband speed, Latino share and year."""
    t = Tables(spark, root)
    return broadband.district_absence_model(t.district_areas, t.broadband_coverage, t.absenteeism,
                                            t.enrollment)


# -- incremental builds (need spark.checkpoint.dir) -------------------------------------

def absenteeism_panel_stream(spark: SparkSession, root: str) -> DataFrame:
    """The absenteeism panel built incrementally from the landed rows."""
    from civitas.streaming import panels
    return panels.absenteeism_panel_from_table(spark, root)


def enrollment_panel_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running enrollment totals by year and ethnic label, built incrementally."""
    from civitas.streaming import panels
    return panels.enrollment_totals_from_table(spark, root)


def report_pages_stream(spark: SparkSession, root: str) -> DataFrame:
    """Latest usable figures per page key, built incrementally as pages land."""
    from civitas.streaming import panels
    return panels.latest_pages_from_table(spark, root)


def school_absence_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Spread of school absence rates per category, per year and over all years."""
    return schools.absence_rate_quantiles(schools.extend_summaries(
        Tables(spark, root).absenteeism, shared_folder(spark, "absence-rate-summaries")))


def coverage_in_window(spark: SparkSession, root: str) -> DataFrame:
    """The coverage areas that meet a map window, from a layer stored by neighbourhood."""
    return broadband.coverage_in_window(Tables(spark, root).broadband_coverage,
                                        shared_folder(spark, "coverage-layer"))
