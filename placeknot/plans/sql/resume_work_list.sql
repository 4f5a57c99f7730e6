WITH needed AS (SELECT fid, unnest(range(1, IF(ext_id = '-1', 8, 9))) AS step FROM clean_places WHERE is_located),
missing AS (SELECT * FROM needed ANTI JOIN (FROM distinct_replies WHERE bindings IS NOT NULL) USING (fid, step))
SELECT fid, array_to_string(list(DISTINCT step ORDER BY step), ',') AS missing_steps,
       count(request_id) AS failed_requests
FROM missing LEFT JOIN distinct_replies USING (fid, step)
GROUP BY fid
