SELECT fid, entity, n_points, distance_km FROM nearby_pairs
