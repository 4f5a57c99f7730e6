SELECT fid, entity, bool_or(term = place_name) AS is_exact, min(km) AS distance_km
FROM point_distances JOIN clean_places USING (fid) JOIN stated_terms USING (entity)
JOIN folded_texts n ON n.text = place_name JOIN folded_texts a ON a.text = term
WHERE km <= 100 AND kind = 'alt' AND lang = 'en' AND place_name <> '' AND n.folded = a.folded
GROUP BY ALL
