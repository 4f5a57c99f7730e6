WITH first_rows AS (
    SELECT * FROM match_shards QUALIFY row_number() OVER (PARTITION BY fid, entity ORDER BY written_at, row_id) = 1),
first_winners AS (
    SELECT * FROM first_rows
    QUALIFY row_number() OVER (PARTITION BY fid ORDER BY score DESC, length(entity), entity) = 1)
SELECT fid, f.entity AS old_entity, f.score AS old_score, b.entity AS new_entity, b.score AS new_score,
       f.entity <> b.entity AS winner_changed
FROM first_winners f JOIN best_rows b USING (fid)
WHERE winner_changed OR f.score <> b.score
