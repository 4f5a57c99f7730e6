SELECT fid, entity, step, score, name_status, ext_id_status, link_status FROM pair_scores WHERE origin = 'reply'
