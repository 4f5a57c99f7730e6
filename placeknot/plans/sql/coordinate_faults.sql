WITH tries AS (
    SELECT fid, link, unnest([0, 1, 2, 3]) AS turn, unnest(['', 'swapped', 'lon_sign', 'lat_sign']) AS fault,
           unnest([lon, lat, -lon, lon]) AS new_lon, unnest([lat, lon, lat, -lat]) AS new_lat
    FROM places WHERE isfinite(lon) AND isfinite(lat))
SELECT fid, fault, new_lon, new_lat,
       2 * 6371.0088 * asin(least(1, sqrt(
           pow(sin(radians(lat - new_lat) / 2), 2)
           + cos(radians(new_lat)) * cos(radians(lat)) * pow(sin(radians(lon - new_lon) / 2), 2)))) AS distance_km
FROM tries JOIN entity_points ON entity = link
WHERE abs(new_lon) <= 180 AND abs(new_lat) <= 90 AND distance_km <= 50
QUALIFY row_number() OVER (PARTITION BY fid ORDER BY turn, distance_km) = 1 AND turn > 0
