-- Rows with at least one failing ring, per polygon layer and check.
WITH c AS (
  SELECT 'district_areas' AS layer,
         count(*) FILTER (WHERE len(list_filter(flatten(geometry), lambda r: len(r) > 0 AND (r[1].x <> r[-1].x OR r[1].y <> r[-1].y))) > 0) AS open_ring,
         count(*) FILTER (WHERE len(list_filter(flatten(geometry), lambda r: len(list_distinct(r)) < 3 OR (0.5 * coalesce(list_sum(list_transform(range(1, len(r) + 1), lambda i: (r[i].x - r[1].x) * (r[i % len(r) + 1].y - r[1].y) - (r[i % len(r) + 1].x - r[1].x) * (r[i].y - r[1].y))), 0)) = 0)) > 0) AS degenerate_ring,
         count(*) FILTER (WHERE len(list_filter(list_transform(geometry, lambda poly: poly[1]), lambda r: (0.5 * coalesce(list_sum(list_transform(range(1, len(r) + 1), lambda i: (r[i].x - r[1].x) * (r[i % len(r) + 1].y - r[1].y) - (r[i % len(r) + 1].x - r[1].x) * (r[i].y - r[1].y))), 0)) < 0)) > 0) AS clockwise_shell,
         count(*) FILTER (WHERE len(list_filter(flatten(flatten(geometry)), lambda p: abs(p.x) > 20037508.35 OR abs(p.y) > 20037508.35)) > 0) AS out_of_range
  FROM district_areas
  UNION ALL
  SELECT 'broadband_coverage' AS layer,
         count(*) FILTER (WHERE len(list_filter(flatten(geometry), lambda r: len(r) > 0 AND (r[1].x <> r[-1].x OR r[1].y <> r[-1].y))) > 0) AS open_ring,
         count(*) FILTER (WHERE len(list_filter(flatten(geometry), lambda r: len(list_distinct(r)) < 3 OR (0.5 * coalesce(list_sum(list_transform(range(1, len(r) + 1), lambda i: (r[i].x - r[1].x) * (r[i % len(r) + 1].y - r[1].y) - (r[i % len(r) + 1].x - r[1].x) * (r[i].y - r[1].y))), 0)) = 0)) > 0) AS degenerate_ring,
         count(*) FILTER (WHERE len(list_filter(list_transform(geometry, lambda poly: poly[1]), lambda r: (0.5 * coalesce(list_sum(list_transform(range(1, len(r) + 1), lambda i: (r[i].x - r[1].x) * (r[i % len(r) + 1].y - r[1].y) - (r[i % len(r) + 1].x - r[1].x) * (r[i].y - r[1].y))), 0)) < 0)) > 0) AS clockwise_shell,
         count(*) FILTER (WHERE len(list_filter(flatten(flatten(geometry)), lambda p: abs(p.x) > 180.0 OR abs(p.y) > 85.06)) > 0) AS out_of_range
  FROM broadband_coverage)
SELECT layer, 'open_ring' AS check_name, open_ring::BIGINT AS n_rows FROM c
UNION ALL SELECT layer, 'degenerate_ring', degenerate_ring::BIGINT FROM c
UNION ALL SELECT layer, 'clockwise_shell', clockwise_shell::BIGINT FROM c
UNION ALL SELECT layer, 'out_of_range', out_of_range::BIGINT FROM c
