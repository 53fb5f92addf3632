-- School-level chronic absenteeism rows, exact repeats once, with the 14-digit school key.
WITH d AS (SELECT DISTINCT * FROM absenteeism WHERE aggregate_level = 'S')
SELECT academic_year,
       CASE WHEN county_code IS NULL OR district_code IS NULL OR school_code IS NULL THEN NULL
            ELSE printf('%02d', county_code) || printf('%05d', district_code) || printf('%07d', school_code)
       END AS cds_code,
       county_code, district_code, school_code, county_name, district_name, school_name,
       charter_school,
       CASE WHEN reporting_category = 'GRK' THEN 'GRKN' ELSE reporting_category END AS reporting_category,
       eligible_cumulative_enrollment AS eligible,
       chronic_absenteeism_count AS chronic
FROM d
