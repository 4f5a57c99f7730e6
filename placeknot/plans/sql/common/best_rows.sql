-- Each delivered feature's best row, with its runners-up, grades and bands.
WITH field AS (
    SELECT fid, least(3, count(*))::INT AS n_top, least(3, count(*) FILTER (near_tie))::INT AS near_ties,
           list(entity ORDER BY candidate_rank)[1:3] AS top, count(*) AS n_candidates,
           arg_min(entity, candidate_rank) FILTER (agrees) AS agreeing_entity,
           max(score) FILTER (agrees) AS agreeing_score
    FROM current_rows GROUP BY fid)
SELECT *,
       IF(agreeing_entity <> entity AND agreeing_score > -500, agreeing_entity, NULL) AS rival_entity,
       CASE WHEN score > 120 AND page_en <> '' AND near_ties = 1 AND distance_km < 20 THEN 'F1_OK'
            WHEN score > 90 AND page_en <> '' AND distance_km < 50 THEN 'F2_GOOD'
            WHEN score > 75 THEN IF(page_en <> '', 'F3_MEDIUM', 'F4_MAYBE')
            ELSE 'F9_BAD' END AS match_status,
       IF(link <> '', 'NE0Y', 'NE1N') AS has_link,
       CASE WHEN link = entity THEN 'EQ' WHEN link <> '' THEN 'NE' ELSE 'Na' END AS link_status,
       CASE WHEN agrees THEN 'EQ'
            WHEN ext_id NOT IN ('', '-1') AND entity_ext_ids NOT IN ('', '##') THEN 'NE' ELSE 'Na' END AS ext_id_status,
       'S' || len([floor FOR floor IN [150, 120, 90, 60, 30] IF score < floor]) AS score_band,
       ['CN', 'C1', 'C2', 'C3'][near_ties + 1] AS tie_band,
       CASE WHEN distance_km <= -1 THEN 'DX' WHEN distance_km <= 5 THEN 'D00-05' WHEN distance_km <= 10 THEN 'D05-10'
            WHEN distance_km > 100 THEN 'D100-'
            ELSE format('D{}0-{}0', ceil(distance_km / 10)::INT - 1, ceil(distance_km / 10)::INT) END AS distance_band,
       score > 75 AND link_status = 'Na' AND near_ties = 1 AND rival_entity IS NULL AS is_new_link
FROM current_rows JOIN field USING (fid)
WHERE candidate_rank = 1
