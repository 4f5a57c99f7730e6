-- Both sides of all pairs that get a score, by origin: 'nearby', 'search' or 'reply'.
WITH searched AS (
    SELECT * FROM (SELECT fid, entity, step, distance_km FROM class_step_pairs
                   UNION ALL SELECT fid, entity, 8, distance_km FROM ext_id_pairs
                   UNION ALL SELECT fid, entity, 9, distance_km FROM label_pairs)
    QUALIFY step = min(step) OVER (PARTITION BY fid, entity)),
pairs AS (
    SELECT origin, fid, entity, step, distance_km, entity_label, label_ru, countries, aliases, ext_ids, sites,
           population IS NOT NULL AS has_population, has_sister_city
    FROM (SELECT 'search' AS origin, * FROM searched
          UNION ALL SELECT 'nearby', fid, entity, NULL, distance_km FROM nearby_pairs)
    JOIN entity_facts USING (entity)
    UNION ALL
    SELECT 'reply', fid, entity, step, distance_km, entity_label, label_ru, country,
           regexp_extract_all(aliases, '[^#]+'), regexp_extract_all(ext_ids, '[^#]+'), sites,
           population <> '', sister_city <> ''
    FROM reply_findings)
SELECT * FROM pairs JOIN clean_places USING (fid)
