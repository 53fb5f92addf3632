-- Housing-adjusted poverty ratios and the low-income flag per distinct person.
WITH p AS (SELECT DISTINCT ON (serial, pernum) * FROM persons),
heads AS (
  SELECT CAST(statefip AS VARCHAR) || CAST(puma AS VARCHAR) AS geoid, rentgrs, hhwt
  FROM p WHERE ownershp = 2 AND bedrooms = 3 AND kitchen = 4 AND plumbing = 20 AND pernum = 1),
rw AS (SELECT geoid, rentgrs, sum(hhwt) AS w, count(*) AS n FROM heads GROUP BY ALL),
rc AS (SELECT *, sum(w) OVER (PARTITION BY geoid ORDER BY rentgrs) AS cum,
              sum(w) OVER (PARTITION BY geoid) AS tot FROM rw),
first_half AS (SELECT geoid, min(rentgrs) AS r1 FROM rc WHERE 2 * cum >= tot GROUP BY geoid),
rent AS (
  SELECT f.geoid,
         CASE WHEN 2 * rc.cum = rc.tot
              THEN (f.r1 + coalesce((SELECT min(x.rentgrs) FROM rw x
                                     WHERE x.geoid = f.geoid AND x.rentgrs > f.r1), f.r1)) / 2.0
              ELSE f.r1::DOUBLE END AS amgr,
         (SELECT sum(n) FROM rw x WHERE x.geoid = f.geoid)::BIGINT AS n_units
  FROM first_half f JOIN rc ON rc.geoid = f.geoid AND rc.rentgrs = f.r1),
a AS (
  SELECT p.*, CAST(p.statefip AS VARCHAR) || CAST(p.puma AS VARCHAR) AS geoid, rent.amgr
  FROM p LEFT JOIN rent ON rent.geoid = CAST(p.statefip AS VARCHAR) || CAST(p.puma AS VARCHAR)),
b AS (
  SELECT *,
    CASE WHEN ownershp = 1 AND mortgage = 1 THEN 0.402::DOUBLE * (amgr / 1150.0::DOUBLE) + 0.598::DOUBLE
         WHEN (ownershp = 1 AND mortgage = 2) OR mortgage IN (3, 4)
              THEN 0.504::DOUBLE * (amgr / 1150.0::DOUBLE) + 0.496::DOUBLE
         WHEN ownershp = 2 AND mortgage = 0 THEN 0.514::DOUBLE * (amgr / 1150.0::DOUBLE) + 0.486::DOUBLE
    END AS adjustment,
    numprec::DOUBLE / 2 > (bedrooms - 1)::DOUBLE AS oc,
    relate IN (5, 6, 7, 8, 10) AS relative,
    relate IN (3, 4) AS child
  FROM a),
c AS (
  SELECT *,
    CAST(round_even(poverty::DOUBLE * (1.0::DOUBLE / adjustment), 0) AS INTEGER) AS adj_poverty,
    CAST(round_even(poverty_head::DOUBLE * (1.0::DOUBLE / adjustment), 0) AS INTEGER) AS adj_poverty_head,
    CAST(oc AS INTEGER) AS overcrowded,
    CAST(child AND sftype IN (3, 4) AND age >= 18 AS INTEGER) AS middle_gen,
    CAST(relative AND age < 65 AND NOT (relate = 7 AND momloc = 0 AND poploc = 0 AND (age < 18 OR
         (sploc = 0 AND nchild = 0 AND momloc_head = 0 AND poploc_head = 0 AND sploc_head = 0
          AND nchild_head = 0))) AS INTEGER) AS relative_rule,
    CASE WHEN relate <> 9 THEN 0
         WHEN gcrespon_head = 2 AND age < 18 THEN 0
         WHEN sftype = 4 AND age_mom IS NULL THEN NULL
         WHEN sftype = 4 AND age_mom < 18 THEN 0
         WHEN sftype = 3 AND age_pop IS NULL THEN NULL
         WHEN sftype = 3 AND age_pop < 18 THEN 0
         ELSE 1 END AS grandchild,
    CAST(child AND sftype IN (1, 2) AS INTEGER) AS married_child,
    CASE WHEN related <> 1260 THEN 0
         WHEN (coalesce(related_mom = 1114, false) OR coalesce(related_pop = 1114, false))
              AND (age < 18 OR NOT oc) THEN 0
         ELSE 1 END AS non_relative,
    CAST(child AND sftype = 0 AND age > 17 AND oc AS INTEGER) AS single_adult,
    CAST(relative AND age >= 65 AND oc AS INTEGER) AS older_relative,
    CASE WHEN hispan <> 0 THEN 'Latino' WHEN race = 1 THEN 'White' WHEN race = 2 THEN 'Black'
         WHEN race = 3 THEN 'AIAN' WHEN race IN (4, 5, 6) THEN 'AAPI'
         WHEN race IN (8, 9) THEN 'Two or More' ELSE 'Other' END AS race_comb,
    CAST(age BETWEEN 5 AND 17 AS INTEGER) AS student_aged
  FROM b),
d AS (
  SELECT *,
    CASE WHEN adj_poverty > 125 OR adj_poverty_head > 125 THEN 0
         WHEN adj_poverty <= 125 AND adj_poverty_head <= 125 THEN 1 END AS poor
  FROM c),
e AS (
  SELECT *,
    CASE WHEN poor = 0 OR middle_gen = 0 THEN 0 WHEN poor = 1 AND middle_gen = 1 THEN 1 END AS du1,
    CASE WHEN poor = 0 OR relative_rule = 0 THEN 0 WHEN poor = 1 AND relative_rule = 1 THEN 1 END AS du2,
    CASE WHEN poor = 0 OR grandchild = 0 THEN 0 WHEN poor = 1 AND grandchild = 1 THEN 1 END AS du3,
    CASE WHEN poor = 0 OR married_child = 0 THEN 0 WHEN poor = 1 AND married_child = 1 THEN 1 END AS du4,
    CASE WHEN poor = 0 OR non_relative = 0 THEN 0 WHEN poor = 1 AND non_relative = 1 THEN 1 END AS du5,
    CASE WHEN poor = 0 OR single_adult = 0 THEN 0 WHEN poor = 1 AND single_adult = 1 THEN 1 END AS du6,
    CASE WHEN poor = 0 OR older_relative = 0 THEN 0 WHEN poor = 1 AND older_relative = 1 THEN 1 END AS du7
  FROM d),
cl AS (
  SELECT *,
    CASE WHEN du1 = 1 OR du2 = 1 OR du3 = 1 OR du4 = 1 OR du5 = 1 OR du6 = 1 OR du7 = 1 THEN 1
         WHEN du1 IS NULL OR du2 IS NULL OR du3 IS NULL OR du4 IS NULL OR du5 IS NULL
              OR du6 IS NULL OR du7 IS NULL THEN NULL
         ELSE 0 END AS doubledup
  FROM e)
SELECT serial, pernum, adjustment, adj_poverty, adj_poverty_head, poor FROM cl
