SELECT fid, entity, best_similarity, name_status, in_aliases, name_points AS points
FROM pair_scores
WHERE origin = 'nearby'
