SELECT entity, count(*) AS n_features, first(fid ORDER BY score DESC, fid) AS top_fid, max(score) AS top_score,
       count(*) FILTER (link = entity) AS n_linked
FROM best_rows
WHERE score > 75
GROUP BY entity
HAVING count(*) >= 2
