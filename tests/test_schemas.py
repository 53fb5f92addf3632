"""Column names and types of every result table (the published layout of each table)."""

from __future__ import annotations

import pytest

from civitas import queries
from tests.conftest import scale_dir

EXPECTED = {
    "doubled_up_totals_all_counties": (
        "year int, county string, race_comb string, source string, count double, count_se double"
    ),
    "district_absence_model": (
        "term string, coefficient double, std_error double, n_obs bigint, n_districts bigint"
    ),
    "school_register": (
        "cds_code string, names string, first_year string, last_year string, enrollment_years int, "
        "absenteeism_years int, page_years int"
    ),
    "school_segregation_by_county": (
        "year string, county string, students bigint, n_schools bigint, segregation double, "
        "between_districts double, within_districts double"
    ),
    "absenteeism_by_county": (
        "academic_year string, county_name string, chronic bigint, eligible bigint, "
        "rate double"
    ),
    "absenteeism_by_district": (
        "academic_year string, cd_code string, chronic bigint, eligible bigint, rate double, "
        "n_schools bigint"
    ),
    "absenteeism_by_grade": (
        "academic_year string, year_date date, reporting_category string, chronic bigint, "
        "eligible bigint, rate double"
    ),
    "absenteeism_by_race": (
        "academic_year string, reporting_category string, chronic bigint, eligible bigint, "
        "rate double"
    ),
    "absenteeism_panel": (
        "academic_year string, cds_code string, county_code int, district_code int, "
        "school_code int, county_name string, district_name string, school_name string, "
        "charter_school string, reporting_category string, eligible bigint, chronic bigint"
    ),
    "absenteeism_quality_check": (
        "academic_year string, n_rows bigint, n_repeated bigint, n_school_rows bigint, "
        "n_suppressed bigint, n_impossible bigint, n_grk bigint"
    ),
    "adjusted_poverty": (
        "serial bigint, pernum int, adjustment double, adj_poverty int, "
        "adj_poverty_head int, poor int"
    ),
    "adjusted_poverty_rate_by_county": (
        "year int, countyfip int, rate double, rate_se double, n_persons bigint"
    ),
    "area_median_rent": "geoid string, amgr double, n_units bigint",
    "area_median_rent_approx": "geoid string, amgr_approx double, n_units bigint",
    "county_enrollment_index": "year string, county string, count bigint, prop double",
    "county_group_share": "year string, county string, prop_latino double",
    "grade_progression_by_county": "year string, county string, grade string, students bigint, "
                                   "next_students bigint, ratio double",
    "doubled_up_identification_gap": (
        "county string, race string, reported bigint, estimated double, estimated_se double, "
        "gap double, reported_share double"),
    "multiplier_sensitivity": "national_rent int, year int, race_comb string, mult double, "
                              "mult_se double, relative double",
    "homeless_estimates_county_multipliers": (
        "county string, race string, students bigint, total bigint, n_persons bigint, "
        "multiplier_source string, mult double, mult_se double, estimated_total double, "
        "estimated_total_se double, estimated_prop double"),
    "county_index_with_share": (
        "year string, county string, count bigint, prop double, prop_latino double"
    ),
    "county_multiplier_check": (
        "year int, countyfip int, race_comb string, mult double, mult_se double"
    ),
    "county_name_reconciliation": (
        "county string, in_population boolean, in_pages boolean, in_codes boolean"
    ),
    "county_year_profile": (
        "county_number int, academic_year string, county_name string, enrollment bigint, "
        "latino_share double, absence_rate double, homeless bigint"
    ),
    "coverage_reproject": (
        "feature_id bigint, provider_id int, tech_code int, max_ad_down double, "
        "max_ad_up double, geometry array<array<array<struct<x:double,y:double>>>>"
    ),
    "coverage_without_district": "feature_id bigint, provider_id int, area double",
    "demographic_recode": "serial bigint, pernum int, race_comb string, student_aged int",
    "district_area": "cd_code string, area double, n_polygons int, n_holes int",
    "district_broadband": (
        "cd_code string, district_name string, county_number int, "
        "geometry array<array<array<struct<x:double,y:double>>>>, covered_area double, "
        "avg_dn double, avg_up double"
    ),
    "district_broadband_absence": (
        "cd_code string, academic_year string, avg_dn double, avg_up double, "
        "absence_rate double"
    ),
    "district_coverage_overlay": (
        "cd_code string, feature_id bigint, overlap_area double, max_ad_down double, "
        "max_ad_up double"
    ),
    "district_coverage_pairs": "cd_code string, feature_id bigint, touch_only boolean",
    "district_provider_coverage": (
        "cd_code string, provider_id int, provider_name string, covered_area double, "
        "avg_dn double, n_features bigint"
    ),
    "doubled_up_flags": (
        "serial bigint, pernum int, year int, countyfip int, perwt bigint, race_comb string, "
        "student_aged int, poor int, du1 int, du2 int, du3 int, du4 int, du5 int, du6 int, "
        "du7 int, doubledup int"
    ),
    "doubled_up_rate_by_county": (
        "year int, countyfip int, race_comb string, rate double, rate_se double, "
        "n_persons bigint"
    ),
    "doubled_up_rule_totals": (
        "year int, rule string, total double, total_se double, null_weight bigint"
    ),
    "doubled_up_students_by_county": (
        "year int, county string, race_comb string, students double, students_se double"
    ),
    "doubled_up_totals": "year int, county string, race_comb string, count double, count_se double",
    "doubled_up_totals_by_area": (
        "year int, geoid string, count double, count_se double, n_persons bigint"
    ),
    "doubled_up_totals_replicate_se": (
        "year int, county string, race_comb string, count double, count_se_rep double"
    ),
    "dwelling_counts_from_pages": (
        "cds string, year string, county string, label string, doubled_up string, "
        "shelters string, unsheltered string, hotels_motels string, unknown string"
    ),
    "dwelling_type_shares": (
        "cds string, year string, county string, dwelling string, students bigint, "
        "share double, n_suppressed int"
    ),
    "enrollment_by_grade": "year string, grade string, count bigint",
    "enrollment_by_race": "year string, ethnic_label string, count bigint",
    "enrollment_panel": (
        "year string, academic_year string, cds_code string, county string, district string, "
        "school string, ethnic int, ethnic_label string, gender string, kdgn bigint, "
        "gr_1 bigint, gr_2 bigint, gr_3 bigint, gr_4 bigint, gr_5 bigint, gr_6 bigint, "
        "gr_7 bigint, gr_8 bigint, gr_9 bigint, gr_10 bigint, gr_11 bigint, gr_12 bigint, "
        "ungr_elm bigint, ungr_sec bigint, enr_total bigint"
    ),
    "enrollment_total_check": (
        "academic_year string, n_rows bigint, n_repeated bigint, n_mismatch bigint, "
        "n_unknown_county bigint"
    ),
    "estimate_state_reconciliation": (
        "race string, measure string, state_value double, county_sum double, "
        "difference double"
    ),
    "geometry_quality_check": "layer string, check_name string, n_rows bigint",
    "homeless_count_index": (
        "cds string, year string, county string, total bigint, first_year string, "
        "trend_index double"
    ),
    "homeless_counts_from_pages": (
        "cds string, year string, county string, african_american bigint, "
        "american_indian_or_alaska_native bigint, asian bigint, filipino bigint, "
        "hispanic_or_latino bigint, pacific_islander bigint, white bigint, "
        "two_or_more_races bigint, not_reported bigint"
    ),
    "homeless_estimates": (
        "county string, race string, students bigint, total bigint, total_prop double, "
        "estimated_total double, estimated_total_se double, estimated_prop double, "
        "doubledup double, doubledup_se double, doubledup_prop double"
    ),
    "homeless_estimates_by_year": (
        "year string, county string, race string, students bigint, total bigint, "
        "total_prop double, estimated_total double, estimated_total_se double, "
        "estimated_prop double, doubledup double, doubledup_se double, doubledup_prop double"
    ),
    "homeless_estimates_moe": (
        "county string, race string, estimated_total double, estimated_moe double, "
        "estimated_lower double, estimated_upper double, doubledup double, "
        "doubledup_moe double, doubledup_lower double, doubledup_upper double"
    ),
    "homeless_estimates_published": (
        "county string, race string, students bigint, total bigint, total_prop double, "
        "estimated_total double, estimated_prop double, doubledup double, "
        "doubledup_prop double"
    ),
    "homeless_share_by_county": (
        "cds string, year string, county string, latino bigint, total bigint, "
        "latino_share double, latino_percent double"
    ),
    "homeless_share_by_year": "year string, latino bigint, total bigint, percentage double",
    "household_relationship_flags": (
        "serial bigint, pernum int, overcrowded int, middle_gen int, relative_rule int, "
        "grandchild int, married_child int, non_relative int, single_adult int, "
        "older_relative int"
    ),
    "housing_cost_adjustment": (
        "serial bigint, pernum int, geoid string, amgr double, adjustment double"
    ),
    "html_table_cells": (
        "page_id bigint, table_id string, row_index int, col_index int, is_header boolean, "
        "text string"
    ),
    "multiplier_expansion": (
        "county string, race string, students bigint, mult double, estimated_total double, "
        "estimated_total_se double"
    ),
    "overcrowding_rate_by_county": (
        "year int, countyfip int, rate double, rate_se double, n_persons bigint"
    ),
    "page_quarantine": (
        "page_id bigint, cds string, level string, year string, fetched_at timestamp, "
        "reason string"
    ),
    "persons_quality_check": "check_name string, n_rows bigint",
    "population_long": "county string, race string, total bigint",
    "report_manifest": (
        "cds string, level string, year string, n_fetches bigint, latest_page_id bigint, "
        "status string"
    ),
    "school_absence_by_majority_label": (
        "major string, n_schools bigint, chronic bigint, eligible bigint, rate double"
    ),
    "school_absence_rate_histogram": "bin int, lower double, upper double, n bigint",
    "school_concentration_histogram": "bin int, lower double, upper double, n bigint",
    "school_homeless_rate": (
        "cds string, year string, enrollment bigint, homeless bigint, n_suppressed int, "
        "rate double"
    ),
    "school_majority_by_year": "academic_year string, major string, n_schools bigint, share double",
    "school_majority_frequency": "major string, n_schools bigint, share double",
    "school_majority_label": "cds_code string, school string, major string",
    "school_share_histogram": "ethnic_label string, bin int, lower double, upper double, n bigint",
    "student_counts_long": "county string, race string, students bigint",
    "student_multipliers": "year int, race_comb string, mult double, mult_se double",
    "student_multipliers_replicate_se": (
        "year int, race_comb string, mult double, mult_se_rep double"
    ),
    "survey_design_summary": (
        "year int, n_rows bigint, n_persons bigint, n_repeated bigint, n_households bigint, "
        "person_weight bigint, household_weight bigint, n_replicates int"
    ),
    "table_profile": "table_name string, n_columns int, n_rows bigint, columns array<string>",
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_schema(spark, name):
    df = getattr(queries, name)(spark, scale_dir("sf0.001"))
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == EXPECTED[name]
