-- Census population by county (state row included) and the seven race groups.
WITH s AS (SELECT max(state_name) AS state_name FROM county_codes),
c AS (
  SELECT regexp_replace(label, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS lab,
         * EXCLUDE (label)
  FROM census_population),
n AS (
  SELECT nfc_normalize(regexp_replace(
           CASE WHEN suffix(lab, ' County, ' || s.state_name)
                THEN substr(lab, 1, length(lab) - length(' County, ' || s.state_name)) ELSE lab END,
           '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS county,
         TRY_CAST(CASE WHEN regexp_matches(replace(regexp_replace(white, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ',', ''), '^[+-]?[0-9]+$') THEN replace(regexp_replace(white, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ',', '') END AS BIGINT) AS white,
         TRY_CAST(CASE WHEN regexp_matches(replace(regexp_replace(black, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ',', ''), '^[+-]?[0-9]+$') THEN replace(regexp_replace(black, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ',', '') END AS BIGINT) AS black,
         TRY_CAST(CASE WHEN regexp_matches(replace(regexp_replace(aian, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ',', ''), '^[+-]?[0-9]+$') THEN replace(regexp_replace(aian, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ',', '') END AS BIGINT) AS aian,
         TRY_CAST(CASE WHEN regexp_matches(replace(regexp_replace(asian, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ',', ''), '^[+-]?[0-9]+$') THEN replace(regexp_replace(asian, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ',', '') END AS BIGINT) AS asian,
         TRY_CAST(CASE WHEN regexp_matches(replace(regexp_replace(pacific_islander, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ',', ''), '^[+-]?[0-9]+$') THEN replace(regexp_replace(pacific_islander, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ',', '') END AS BIGINT) AS pacific_islander,
         TRY_CAST(CASE WHEN regexp_matches(replace(regexp_replace(other_race, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ',', ''), '^[+-]?[0-9]+$') THEN replace(regexp_replace(other_race, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ',', '') END AS BIGINT) AS other_race,
         TRY_CAST(CASE WHEN regexp_matches(replace(regexp_replace(two_or_more, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ',', ''), '^[+-]?[0-9]+$') THEN replace(regexp_replace(two_or_more, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ',', '') END AS BIGINT) AS two_or_more,
         TRY_CAST(CASE WHEN regexp_matches(replace(regexp_replace(latino, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ',', ''), '^[+-]?[0-9]+$') THEN replace(regexp_replace(latino, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ',', '') END AS BIGINT) AS latino
  FROM c, s)
SELECT county, 'White' AS race, white AS total FROM n
UNION ALL SELECT county, 'Black', black FROM n
UNION ALL SELECT county, 'AIAN', aian FROM n
UNION ALL SELECT county, 'AAPI', asian + pacific_islander FROM n
UNION ALL SELECT county, 'Other', other_race FROM n
UNION ALL SELECT county, 'Two or More', two_or_more FROM n
UNION ALL SELECT county, 'Latino', latino FROM n
