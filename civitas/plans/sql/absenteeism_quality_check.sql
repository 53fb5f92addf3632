-- Per academic year: stored rows, repeats, school rows, suppressed, impossible and GRK rows.
WITH s AS (SELECT academic_year, count(*)::BIGINT AS n_rows FROM absenteeism GROUP BY ALL),
d AS (SELECT DISTINCT * FROM absenteeism),
a AS (
  SELECT academic_year, count(*)::BIGINT AS n_distinct,
         count(*) FILTER (WHERE aggregate_level = 'S')::BIGINT AS n_school_rows,
         count(*) FILTER (WHERE chronic_absenteeism_count IS NULL
                          OR eligible_cumulative_enrollment IS NULL)::BIGINT AS n_suppressed,
         count(*) FILTER (WHERE chronic_absenteeism_count > eligible_cumulative_enrollment)::BIGINT AS n_impossible,
         count(*) FILTER (WHERE reporting_category = 'GRK')::BIGINT AS n_grk
  FROM d GROUP BY ALL)
SELECT s.academic_year, s.n_rows, s.n_rows - a.n_distinct AS n_repeated, a.n_school_rows,
       a.n_suppressed, a.n_impossible, a.n_grk
FROM s JOIN a USING (academic_year)
