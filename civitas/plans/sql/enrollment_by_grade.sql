-- Enrollment per year and grade (kindergarten to grade 12), distinct rows.
WITH d AS (SELECT DISTINCT * FROM enrollment),
l AS (UNPIVOT (SELECT substr(academic_year, 1, 4) AS year, kdgn, gr_1, gr_2, gr_3, gr_4, gr_5,
                      gr_6, gr_7, gr_8, gr_9, gr_10, gr_11, gr_12 FROM d)
      ON COLUMNS(* EXCLUDE (year)) INTO NAME grade VALUE v)
SELECT year, grade, sum(v)::BIGINT AS count FROM l GROUP BY ALL
