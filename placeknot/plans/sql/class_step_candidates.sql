SELECT fid, entity, step, radius_km, distance_km FROM class_step_pairs
