-- County enrollment index joined with the county's Latino share, counties resolved only.
WITH d AS (SELECT DISTINCT * FROM enrollment),
codes AS (SELECT lower(nfc_normalize(regexp_replace(county_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))) AS k,
                 county_name FROM county_codes),
p AS (SELECT substr(d.academic_year, 1, 4) AS year, c.county_name AS county, d.ethnic, d.enr_total
      FROM d LEFT JOIN codes c
        ON c.k = lower(nfc_normalize(regexp_replace(d.county, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')))),
g AS (SELECT year, county, sum(enr_total)::BIGINT AS count,
             sum(enr_total) FILTER (WHERE ethnic = 5) AS latino,
             count(*) FILTER (WHERE ethnic = 5) AS n_latino FROM p GROUP BY ALL),
i AS (SELECT *, first_value(count) OVER (PARTITION BY county ORDER BY year) AS base FROM g)
SELECT year, county, count,
       CASE WHEN base = 0 THEN CASE WHEN count > 0 THEN 'Infinity'::DOUBLE END
            ELSE count::DOUBLE / base END AS prop,
       CASE WHEN count = 0 THEN CASE WHEN latino > 0 THEN 'Infinity'::DOUBLE END
            ELSE latino::DOUBLE / count END AS prop_latino
FROM i WHERE county IS NOT NULL AND n_latino > 0
