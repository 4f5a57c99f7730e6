SELECT fid, entity, ext_id, distance_km FROM ext_id_pairs
