-- Enrollment per year and ethnic label (code 8 and unknown codes form the null group).
WITH d AS (SELECT DISTINCT * FROM enrollment)
SELECT substr(academic_year, 1, 4) AS year,
       CASE ethnic WHEN 0 THEN 'Unknown' WHEN 1 THEN 'AIAN' WHEN 2 THEN 'Asian' WHEN 3 THEN 'PI'
            WHEN 4 THEN 'Filipino' WHEN 5 THEN 'Latino' WHEN 6 THEN 'Black' WHEN 7 THEN 'White'
            WHEN 9 THEN 'Bi/Multiracial' END AS ethnic_label,
       sum(enr_total)::BIGINT AS count
FROM d GROUP BY ALL
