-- Per ethnic label, 30-bin histogram of school shares in 2021-22 with shared edges.
WITH d AS (SELECT DISTINCT * FROM enrollment WHERE academic_year = '2021-22'),
c AS (SELECT cds_code, school, ethnic, sum(enr_total) AS count FROM d GROUP BY ALL),
s AS (SELECT *, sum(count) OVER (PARTITION BY cds_code, school) AS tot FROM c),
v AS (SELECT CASE ethnic WHEN 0 THEN 'Unknown' WHEN 1 THEN 'AIAN' WHEN 2 THEN 'Asian' WHEN 3 THEN 'PI'
                  WHEN 4 THEN 'Filipino' WHEN 5 THEN 'Latino' WHEN 6 THEN 'Black' WHEN 7 THEN 'White'
                  WHEN 8 THEN 'None' WHEN 9 THEN 'Bi/Multiracial' END AS ethnic_label,
             count::DOUBLE / tot AS x
      FROM s WHERE tot > 0),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 29 AS w FROM v),
k AS (SELECT ethnic_label, CASE WHEN b.hi = b.lo THEN 0
                  ELSE least(greatest(CAST(ceil((v.x - b.lo) / b.w - 0.5) AS INTEGER), 0), 29) END AS bin
      FROM v, b),
bins AS (SELECT DISTINCT v.ethnic_label, CAST(i AS INTEGER) AS bin
         FROM v, range(30) t(i), b WHERE b.hi > b.lo OR i = 0)
SELECT bins.ethnic_label, bins.bin,
       CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + (bins.bin - 0.5) * b.w END AS lower,
       CASE WHEN b.hi = b.lo THEN b.hi ELSE b.lo + (bins.bin + 0.5) * b.w END AS upper,
       (SELECT count(*) FROM k WHERE k.bin = bins.bin
          AND k.ethnic_label IS NOT DISTINCT FROM bins.ethnic_label)::BIGINT AS n
FROM bins, b
