WITH nearest AS (
    SELECT fid, entity, min(km) AS distance_km
    FROM point_distances JOIN clean_places USING (fid) JOIN stated_terms USING (entity)
    WHERE km <= 100 AND kind IN ('label', 'alt') AND term = place_name
    GROUP BY fid, entity
    QUALIFY row_number() OVER (PARTITION BY fid ORDER BY round(min(km), 6), length(entity), entity) = 1)
SELECT fid, entity, distance_km, coalesce(entity = link, false) AS agrees FROM places LEFT JOIN nearest USING (fid)
