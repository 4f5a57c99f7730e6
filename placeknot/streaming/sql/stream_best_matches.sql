SELECT fid, entity, score, top[2] AS second_entity, n_candidates FROM best_rows
