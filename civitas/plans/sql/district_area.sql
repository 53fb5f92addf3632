-- Planar area of each district net of holes, with polygon and hole counts.
SELECT cd_code,
       coalesce(list_sum(list_transform(geometry, lambda poly: abs((0.5 * coalesce(list_sum(list_transform(range(1, len(poly[1]) + 1), lambda i: (poly[1][i].x - poly[1][1].x) * (poly[1][i % len(poly[1]) + 1].y - poly[1][1].y) - (poly[1][i % len(poly[1]) + 1].x - poly[1][1].x) * (poly[1][i].y - poly[1][1].y))), 0))) - coalesce(list_sum(list_transform(poly[2:], lambda h: abs((0.5 * coalesce(list_sum(list_transform(range(1, len(h) + 1), lambda i: (h[i].x - h[1].x) * (h[i % len(h) + 1].y - h[1].y) - (h[i % len(h) + 1].x - h[1].x) * (h[i].y - h[1].y))), 0))))), 0))), 0)::DOUBLE AS area,
       len(geometry)::INTEGER AS n_polygons,
       coalesce(list_sum(list_transform(geometry, lambda poly: greatest(len(poly) - 1, 0))), 0)::INTEGER AS n_holes
FROM district_areas
