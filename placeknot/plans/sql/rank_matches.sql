SELECT fid, entity, score, distance_km, array_to_string(top, '#') AS top_entities, near_ties, rival_entity, match_status
FROM best_rows
