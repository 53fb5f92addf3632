-- Clean enrollment panel: distinct rows, year tag, resolved county names, ethnic labels.
WITH d AS (SELECT DISTINCT * FROM enrollment),
codes AS (SELECT lower(nfc_normalize(regexp_replace(county_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))) AS k,
                 county_name FROM county_codes)
SELECT substr(d.academic_year, 1, 4) AS year, d.academic_year, d.cds_code, c.county_name AS county,
       d.district, d.school, d.ethnic,
       CASE d.ethnic WHEN 0 THEN 'Unknown' WHEN 1 THEN 'AIAN' WHEN 2 THEN 'Asian' WHEN 3 THEN 'PI'
            WHEN 4 THEN 'Filipino' WHEN 5 THEN 'Latino' WHEN 6 THEN 'Black' WHEN 7 THEN 'White'
            WHEN 9 THEN 'Bi/Multiracial' END AS ethnic_label,
       d.gender, d.kdgn, d.gr_1, d.gr_2, d.gr_3, d.gr_4, d.gr_5, d.gr_6, d.gr_7, d.gr_8, d.gr_9,
       d.gr_10, d.gr_11, d.gr_12, d.ungr_elm, d.ungr_sec, d.enr_total
FROM d LEFT JOIN codes c
  ON c.k = lower(nfc_normalize(regexp_replace(d.county, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')))
