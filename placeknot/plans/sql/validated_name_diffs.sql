SELECT fid, coalesce(country, '') AS country, coalesce(place_name, '') AS place_name,
       coalesce(entity_label, '') AS entity_label, entity, coalesce(page_en, '') AS page_en
FROM accent_differences
