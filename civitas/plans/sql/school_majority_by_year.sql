-- Share of schools per majority label in every enrollment year.
WITH d AS (SELECT DISTINCT * FROM enrollment),
c AS (SELECT academic_year, cds_code, school, ethnic, sum(enr_total) AS count FROM d GROUP BY ALL),
s AS (SELECT *, count / sum(count) OVER (PARTITION BY academic_year, cds_code, school) AS share FROM c),
l AS (SELECT academic_year, cds_code, school,
             coalesce(max(CASE WHEN share > 0.5 THEN
               CASE ethnic WHEN 0 THEN 'Unknown' WHEN 1 THEN 'AIAN' WHEN 2 THEN 'Asian' WHEN 3 THEN 'PI'
                    WHEN 4 THEN 'Filipino' WHEN 5 THEN 'Latino' WHEN 6 THEN 'Black' WHEN 7 THEN 'White'
                    WHEN 8 THEN 'None' WHEN 9 THEN 'Bi/Multiracial' END END), 'Mixed') AS major
      FROM s GROUP BY ALL)
SELECT academic_year, major, count(*)::BIGINT AS n_schools,
       count(*) / sum(count(*)) OVER (PARTITION BY academic_year) AS share
FROM l GROUP BY academic_year, major
