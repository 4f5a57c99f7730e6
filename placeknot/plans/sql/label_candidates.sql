SELECT fid, entity, n_langs, distance_km FROM label_pairs
