-- What the search steps 1 to 7 find, each pair under its lowest step.
SELECT fid, entity, step,
       CASE WHEN lon BETWEEN -10 AND 60 AND lat > 30 THEN 50 WHEN step <= 2 THEN 150 WHEN step = 3 THEN 120 ELSE 100 END
           AS radius_km,
       avg(km) AS distance_km
FROM point_distances JOIN clean_places USING (fid) JOIN (SELECT DISTINCT step, entity FROM rule_passes) USING (entity)
WHERE km <= 150 AND km <= radius_km
GROUP BY fid, entity, step, radius_km
QUALIFY step = min(step) OVER (PARTITION BY fid, entity)
