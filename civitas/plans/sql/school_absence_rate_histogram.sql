-- 30-bin histogram of school chronic absenteeism rates in 2018-19 (all students).
WITH p AS (SELECT DISTINCT * FROM absenteeism
           WHERE aggregate_level = 'S' AND academic_year = '2018-19'),
v AS (SELECT chronic_absenteeism_count::DOUBLE / eligible_cumulative_enrollment AS x
      FROM p WHERE reporting_category = 'TA' AND chronic_absenteeism_count IS NOT NULL
                   AND eligible_cumulative_enrollment > 0),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 29 AS w FROM v),
k AS (SELECT CASE WHEN b.hi = b.lo THEN 0
                  ELSE least(greatest(CAST(ceil((v.x - b.lo) / b.w - 0.5) AS INTEGER), 0), 29) END AS bin
      FROM v, b),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(30) t(i), b WHERE b.hi > b.lo OR i = 0)
SELECT bins.bin,
       CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + (bins.bin - 0.5) * b.w END AS lower,
       CASE WHEN b.hi = b.lo THEN b.hi ELSE b.lo + (bins.bin + 0.5) * b.w END AS upper,
       (SELECT count(*) FROM k WHERE k.bin = bins.bin)::BIGINT AS n
FROM bins, b
