SELECT entity, count(DISTINCT (a.lon, a.lat))::INT AS n_points,
       max(2 * 6371.0088 * asin(least(1, sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS spread_km
FROM entity_points a JOIN entity_points b USING (entity)
GROUP BY entity
HAVING spread_km > 50
