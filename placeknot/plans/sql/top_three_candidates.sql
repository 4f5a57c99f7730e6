SELECT fid, candidate_rank, entity, score, distance_km, near_tie FROM current_rows WHERE candidate_rank <= 3
