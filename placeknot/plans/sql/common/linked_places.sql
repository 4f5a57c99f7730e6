-- Each place's best match, graded.
WITH best AS (
    SELECT * FROM matched_pairs
    QUALIFY row_number() OVER (PARTITION BY fid ORDER BY score DESC, length(entity), entity) = 1),
tied AS (
    SELECT fid, least(3, count(*) FILTER (m.score >= 0.8::DOUBLE * best.score))::INT AS near_ties
    FROM matched_pairs m JOIN best USING (fid) GROUP BY fid)
SELECT *, CASE WHEN score > 120 AND 'en' IN sites AND near_ties = 1 AND distance_km < 20 THEN 'F1_OK'
               WHEN score > 90 AND 'en' IN sites AND distance_km < 50 THEN 'F2_GOOD'
               WHEN score > 75 THEN IF('en' IN sites, 'F3_MEDIUM', 'F4_MAYBE')
               ELSE 'F9_BAD' END AS match_status
FROM best JOIN tied USING (fid)
