SELECT fid, entity, ext_id, entity_ext_ids, score FROM best_rows WHERE score > 75 AND ext_id_status = 'NE'
