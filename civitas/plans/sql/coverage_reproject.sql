-- Distinct coverage areas with vertices projected to spherical Web Mercator metres.
WITH d AS (SELECT DISTINCT ON (feature_id) * FROM broadband_coverage)
SELECT feature_id, provider_id, tech_code, max_ad_down, max_ad_up,
       list_transform(geometry, lambda poly: list_transform(poly, lambda ring: list_transform(ring,
         lambda p: {'x': 6378137.0 * radians(p.x),
                    'y': 6378137.0 * ln(tan(pi() / 4 + radians(p.y) / 2))}))) AS geometry
FROM d
