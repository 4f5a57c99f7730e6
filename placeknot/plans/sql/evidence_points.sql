SELECT fid, entity, ext_id_status, link_status, round(evidence, 9) AS points FROM pair_scores WHERE origin = 'nearby'
