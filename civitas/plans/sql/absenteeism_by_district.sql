-- Chronic absenteeism rate per district and year for all students, pooled over schools.
WITH p AS (SELECT DISTINCT * FROM absenteeism WHERE aggregate_level = 'S'),
g AS (
  SELECT academic_year, printf('%02d', county_code) || printf('%05d', district_code) AS cd_code,
         coalesce(sum(chronic_absenteeism_count), 0)::BIGINT AS chronic,
         coalesce(sum(eligible_cumulative_enrollment), 0)::BIGINT AS eligible,
         count(DISTINCT school_code)::BIGINT AS n_schools
  FROM p WHERE reporting_category = 'TA'
  GROUP BY ALL)
SELECT academic_year, cd_code, chronic, eligible,
       CASE WHEN eligible = 0 THEN CASE WHEN chronic > 0 THEN 'Infinity'::DOUBLE END
            ELSE chronic::DOUBLE / eligible END AS rate,
       n_schools
FROM g
