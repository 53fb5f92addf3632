-- Per academic year: stored rows, repeats, total mismatches and unresolved counties.
WITH s AS (SELECT academic_year, count(*)::BIGINT AS n_rows FROM enrollment GROUP BY ALL),
d AS (SELECT DISTINCT * FROM enrollment),
codes AS (SELECT lower(nfc_normalize(regexp_replace(county_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))) AS k
          FROM county_codes),
a AS (
  SELECT academic_year, count(*)::BIGINT AS n_distinct,
         count(*) FILTER (WHERE enr_total IS DISTINCT FROM kdgn + gr_1 + gr_2 + gr_3 + gr_4 + gr_5
                          + gr_6 + gr_7 + gr_8 + gr_9 + gr_10 + gr_11 + gr_12 + ungr_elm + ungr_sec)::BIGINT AS n_mismatch,
         count(*) FILTER (WHERE lower(nfc_normalize(regexp_replace(county, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')))
                          NOT IN (SELECT k FROM codes) OR county IS NULL)::BIGINT AS n_unknown_county
  FROM d GROUP BY ALL)
SELECT s.academic_year, s.n_rows, s.n_rows - a.n_distinct AS n_repeated, a.n_mismatch,
       a.n_unknown_county
FROM s JOIN a USING (academic_year)
