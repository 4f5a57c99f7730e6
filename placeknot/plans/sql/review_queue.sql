WITH shortlists AS (
    SELECT fid, string_agg(score::TEXT::DECIMAL(38, 2), '#' ORDER BY candidate_rank) AS top_scores
    FROM current_rows WHERE candidate_rank <= 3 GROUP BY fid),
doubtful AS (
    SELECT fid, concat(fid, '#', place_name, '#', country, '#', province, '#', ls_name) AS place_key, near_ties,
           nullif(link, '') AS link_address, entity AS entity_address, top[2] AS second_address,
           top[3] AS third_address, rival_entity AS rival_address
    FROM best_rows WHERE score > 75 AND (near_ties > 1 OR rival_entity IS NOT NULL))
SELECT fid, place_key, near_ties, top_scores, coalesce('http://graph.example/entity/' || COLUMNS('_address$'), '')
FROM doubtful JOIN shortlists USING (fid)
