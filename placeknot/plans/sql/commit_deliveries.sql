WITH commits(commit_no, ends_at) AS (
    VALUES (1, TIMESTAMPTZ '2025-03-08 00:00:00+00'), (2, TIMESTAMPTZ '2025-03-12 00:00:00+00'), (3, 'infinity')),
stored AS (
    SELECT * FROM match_shards JOIN commits ON written_at < ends_at
    QUALIFY row_number() OVER (PARTITION BY commit_no, fid, entity ORDER BY written_at DESC, row_id DESC) = 1),
compared AS (
    SELECT *, lag(row_id) OVER (PARTITION BY fid, entity ORDER BY commit_no) AS earlier_id,
           row_number() OVER (PARTITION BY commit_no, fid ORDER BY score DESC, length(entity), entity) AS place,
           score >= 0.8::DOUBLE * max(score) OVER (PARTITION BY commit_no, fid) AS near_tie
    FROM stored),
counted AS (
    SELECT commit_no, fid, count(*) FILTER (near_tie) AS near_ties, count(*) AS n_pairs,
           count(*) FILTER (earlier_id IS NULL) AS n_added, count(*) FILTER (earlier_id <> row_id) AS n_replaced
    FROM compared GROUP BY commit_no, fid)
SELECT commit_no, fid, entity, score,
       CASE WHEN score > 120 AND page_en <> '' AND near_ties = 1 AND distance_km < 20 THEN 'F1_OK'
            WHEN score > 90 AND page_en <> '' AND distance_km < 50 THEN 'F2_GOOD'
            WHEN score > 75 THEN IF(page_en <> '', 'F3_MEDIUM', 'F4_MAYBE')
            ELSE 'F9_BAD' END AS match_status,
       n_pairs, n_added, n_replaced
FROM compared JOIN counted USING (commit_no, fid)
WHERE place = 1
