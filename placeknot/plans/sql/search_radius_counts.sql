SELECT fid, count(DISTINCT entity) FILTER (km <= 50) AS n_50, count(DISTINCT entity) FILTER (km <= 100) AS n_100,
       count(DISTINCT entity) FILTER (km <= 120) AS n_120, count(DISTINCT entity) AS n_150
FROM clean_places LEFT JOIN (FROM point_distances WHERE km <= 150) USING (fid)
WHERE is_located
GROUP BY fid
