SELECT fid, row_number() OVER (PARTITION BY fid ORDER BY round(min(km), 6), length(entity), entity)::INT AS nearness,
       entity, min(km) AS distance_km
FROM point_distances
WHERE entity IN (SELECT entity FROM memberships WHERE ancestor = 'Q10')
GROUP BY fid, entity
QUALIFY nearness <= 3
