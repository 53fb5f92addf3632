-- 30-bin histogram over schools of the largest ethnic share in 2021-22.
WITH d AS (SELECT DISTINCT * FROM enrollment WHERE academic_year = '2021-22'),
c AS (SELECT cds_code, school, ethnic, sum(enr_total) AS count FROM d GROUP BY ALL),
s AS (SELECT *, sum(count) OVER (PARTITION BY cds_code, school) AS tot FROM c),
m AS (SELECT cds_code, school, max(count::DOUBLE / tot) AS x FROM s WHERE tot > 0 GROUP BY ALL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 29 AS w FROM m),
k AS (SELECT CASE WHEN b.hi = b.lo THEN 0
                  ELSE least(greatest(CAST(ceil((m.x - b.lo) / b.w - 0.5) AS INTEGER), 0), 29) END AS bin
      FROM m, b),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(30) t(i), b WHERE b.hi > b.lo OR i = 0)
SELECT bins.bin,
       CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + (bins.bin - 0.5) * b.w END AS lower,
       CASE WHEN b.hi = b.lo THEN b.hi ELSE b.lo + (bins.bin + 0.5) * b.w END AS upper,
       (SELECT count(*) FROM k WHERE k.bin = bins.bin)::BIGINT AS n
FROM bins, b
