{{romanized_texts for compared_texts:
SELECT fid, entity, round(jaro_winkler, 9) AS ru_similarity, best_similarity, name_status, in_aliases,
       name_points AS points
FROM pair_scores JOIN pair_similarities USING (origin, fid, entity)
WHERE origin = 'nearby' AND aspect = 'russian'
}}
