-- Chronic absenteeism rate per county and year for all students, pooled over schools.
WITH p AS (SELECT DISTINCT * FROM absenteeism WHERE aggregate_level = 'S'),
g AS (
  SELECT academic_year, county_name,
         coalesce(sum(chronic_absenteeism_count), 0)::BIGINT AS chronic,
         coalesce(sum(eligible_cumulative_enrollment), 0)::BIGINT AS eligible
  FROM p WHERE reporting_category = 'TA'
  GROUP BY ALL)
SELECT *, CASE WHEN eligible = 0 THEN CASE WHEN chronic > 0 THEN 'Infinity'::DOUBLE END
               ELSE chronic::DOUBLE / eligible END AS rate
FROM g
