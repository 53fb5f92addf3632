-- Statewide chronic absenteeism rate per year and grade band, with the year as a date.
WITH p AS (
  SELECT * REPLACE (CASE WHEN reporting_category = 'GRK' THEN 'GRKN'
                                  ELSE reporting_category END AS reporting_category)
  FROM (SELECT DISTINCT * FROM absenteeism WHERE aggregate_level = 'S')),
g AS (
  SELECT academic_year, reporting_category,
         coalesce(sum(chronic_absenteeism_count), 0)::BIGINT AS chronic,
         coalesce(sum(eligible_cumulative_enrollment), 0)::BIGINT AS eligible
  FROM p
  WHERE reporting_category IN ('GRKN', 'GR13', 'GR46', 'GR78', 'GR912')
  GROUP BY ALL)
SELECT academic_year, make_date(CAST(substr(academic_year, 1, 4) AS INTEGER), 1, 1) AS year_date,
       reporting_category, chronic, eligible,
       CASE WHEN eligible = 0 THEN CASE WHEN chronic > 0 THEN 'Infinity'::DOUBLE END
            ELSE chronic::DOUBLE / eligible END AS rate
FROM g
