-- Chronic absenteeism of schools grouped by their majority ethnic label in 2020-21.
WITH d AS (SELECT DISTINCT * FROM enrollment WHERE academic_year = '2020-21'),
c AS (SELECT cds_code, school, ethnic, sum(enr_total) AS count FROM d GROUP BY ALL),
s AS (SELECT *, count / sum(count) OVER (PARTITION BY cds_code, school) AS share FROM c),
l AS (SELECT cds_code, school,
             coalesce(max(CASE WHEN share > 0.5 THEN
               CASE ethnic WHEN 0 THEN 'Unknown' WHEN 1 THEN 'AIAN' WHEN 2 THEN 'Asian' WHEN 3 THEN 'PI'
                    WHEN 4 THEN 'Filipino' WHEN 5 THEN 'Latino' WHEN 6 THEN 'Black' WHEN 7 THEN 'White'
                    WHEN 8 THEN 'None' WHEN 9 THEN 'Bi/Multiracial' END END), 'Mixed') AS major
      FROM s GROUP BY ALL),
a AS (SELECT DISTINCT * FROM absenteeism
      WHERE aggregate_level = 'S' AND academic_year = '2020-21' AND reporting_category = 'TA'),
p AS (SELECT printf('%02d', county_code) || printf('%05d', district_code) || printf('%07d', school_code) AS cds_code,
             chronic_absenteeism_count AS chronic, eligible_cumulative_enrollment AS eligible
      FROM a),
j AS (SELECT l.major, l.cds_code, l.school, p.chronic, p.eligible FROM l JOIN p USING (cds_code)),
g AS (SELECT major, count(DISTINCT (cds_code, school))::BIGINT AS n_schools,
             coalesce(sum(chronic), 0)::BIGINT AS chronic, coalesce(sum(eligible), 0)::BIGINT AS eligible
      FROM j GROUP BY major)
SELECT major, n_schools, chronic, eligible,
       CASE WHEN eligible = 0 THEN CASE WHEN chronic > 0 THEN 'Infinity'::DOUBLE END
            ELSE chronic::DOUBLE / eligible END AS rate
FROM g
