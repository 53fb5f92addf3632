-- Stored person rows failing each structural rule, one row per check.
WITH pairs AS (SELECT serial, pernum, count(*) AS copies FROM persons GROUP BY ALL),
members AS (SELECT serial, count(*) AS n FROM pairs GROUP BY ALL),
checks AS (
  SELECT 'repeated_person' AS check_name, (SELECT coalesce(sum(copies - 1), 0) FROM pairs) AS n_rows
  UNION ALL
  SELECT 'pernum_range', count(*) FILTER (WHERE pernum < 1 OR pernum > numprec) FROM persons
  UNION ALL
  SELECT 'locator_range', count(*) FILTER (WHERE momloc NOT BETWEEN 0 AND numprec
         OR poploc NOT BETWEEN 0 AND numprec OR sploc NOT BETWEEN 0 AND numprec) FROM persons
  UNION ALL
  SELECT 'household_size', count(*) FROM persons p JOIN members m USING (serial) WHERE p.numprec <> m.n
  UNION ALL
  SELECT 'unknown_county', count(*) FROM persons p WHERE p.countyfip <> 0 AND NOT EXISTS (
         SELECT 1 FROM county_codes k WHERE k.statefip = p.statefip AND k.countyfip = p.countyfip)
  UNION ALL
  SELECT 'replicate_count', count(*) FILTER (WHERE coalesce(len(repwtp), -1) <> 80) FROM persons
  UNION ALL
  SELECT 'weight_range', count(*) FILTER (WHERE perwt < 1 OR hhwt < 1) FROM persons)
SELECT check_name, n_rows::BIGINT AS n_rows FROM checks
