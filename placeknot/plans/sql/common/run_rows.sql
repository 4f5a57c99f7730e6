-- The library's own matches, with the columns of delivered rows.
SELECT fid, m.place_name, m.country, m.province, m.ls_name, scale_rank::TEXT AS scale_rank, m.link, ext_id,
       entity, m.entity_label, description, '#' || types || '#' AS entity_types, m.countries AS entity_country,
       concat('#', array_to_string(m.ext_ids, '#'), '#') AS entity_ext_ids, page_en, distance_km, step, score
FROM matched_pairs m JOIN places USING (fid) JOIN entity_facts USING (entity)
