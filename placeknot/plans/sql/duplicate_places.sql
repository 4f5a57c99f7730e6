WITH named AS (SELECT *, lower(trim(place_name, ' ')) AS name_key FROM clean_places WHERE is_located)
SELECT a.fid AS fid_a, b.fid AS fid_b,
       2 * 6371.0088 * asin(least(1, sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km,
       a.link <> '' AND a.link = b.link AS same_link
FROM named a JOIN named b USING (name_key)
WHERE name_key <> '' AND a.fid < b.fid AND distance_km <= 20
