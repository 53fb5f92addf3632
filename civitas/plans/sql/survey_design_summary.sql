-- Size of the survey design per sample year.
WITH s AS (SELECT year, count(*)::BIGINT AS n_rows FROM persons GROUP BY ALL),
d AS (SELECT DISTINCT ON (serial, pernum) * FROM persons)
SELECT d.year, any_value(s.n_rows) AS n_rows, count(*)::BIGINT AS n_persons,
       any_value(s.n_rows) - count(*)::BIGINT AS n_repeated,
       count(DISTINCT serial)::BIGINT AS n_households,
       sum(perwt)::BIGINT AS person_weight,
       coalesce(sum(hhwt) FILTER (WHERE pernum = 1), 0)::BIGINT AS household_weight,
       max(len(repwtp))::INTEGER AS n_replicates
FROM d JOIN s USING (year) GROUP BY d.year
