-- The haversine distance from every located place to every point.
SELECT p.fid, e.entity,
       2 * 6371.0088 * asin(least(1, sqrt(
           pow(sin(radians(e.lat - p.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(e.lat)) * pow(sin(radians(e.lon - p.lon) / 2), 2)))) AS km
FROM clean_places p JOIN entity_points e ON p.is_located
