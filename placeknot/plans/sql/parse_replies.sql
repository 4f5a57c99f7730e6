SELECT request_id, binding_no, fid, step, entity, entity_label, description, country, aliases, ext_ids, page_en,
       coalesce(distance_km, -1) AS distance_km
FROM reply_bindings
