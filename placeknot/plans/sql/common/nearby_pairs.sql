-- The places and entities with valid points within 50 km.
SELECT fid, entity, count(*)::INT AS n_points, avg(km) AS distance_km
FROM point_distances
WHERE km <= 50
GROUP BY fid, entity
