-- What search step 8 finds.
SELECT fid, entity, ext_id, avg(km) AS distance_km
FROM point_distances JOIN clean_places USING (fid) JOIN stated_claims USING (entity)
WHERE prop = 'ext_id' AND is_best AND obj = ext_id AND ext_id <> '-1' AND km <= 1200
GROUP BY ALL
