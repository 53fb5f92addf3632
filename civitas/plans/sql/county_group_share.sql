-- Latino share of enrollment per county and year.
WITH d AS (SELECT DISTINCT * FROM enrollment),
codes AS (SELECT lower(nfc_normalize(regexp_replace(county_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))) AS k,
                 county_name FROM county_codes),
p AS (SELECT substr(d.academic_year, 1, 4) AS year, c.county_name AS county,
             CASE d.ethnic WHEN 0 THEN 'Unknown' WHEN 1 THEN 'AIAN' WHEN 2 THEN 'Asian' WHEN 3 THEN 'PI'
                  WHEN 4 THEN 'Filipino' WHEN 5 THEN 'Latino' WHEN 6 THEN 'Black' WHEN 7 THEN 'White'
                  WHEN 9 THEN 'Bi/Multiracial' END AS ethnic_label, d.enr_total
      FROM d LEFT JOIN codes c
        ON c.k = lower(nfc_normalize(regexp_replace(d.county, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')))),
g AS (SELECT year, county, ethnic_label, sum(enr_total) AS count FROM p GROUP BY ALL),
s AS (SELECT *, sum(count) OVER (PARTITION BY year, county) AS tot FROM g)
SELECT year, county,
       CASE WHEN tot = 0 THEN CASE WHEN count > 0 THEN 'Infinity'::DOUBLE END
            ELSE count::DOUBLE / tot END AS prop_latino
FROM s WHERE ethnic_label = 'Latino'
