-- The gazetteer with '' for null text, the cut external id, and whether the point is valid.
SELECT fid, lon, lat,
       coalesce(COLUMNS(['place_name', 'name_alt', 'ls_name', 'country', 'province', 'link']), ''),
       split_part(coalesce(ext_id_raw, ''), '.', 1) AS ext_id,
       coalesce(lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90, false) AS is_located
FROM places
