-- What search step 9 finds.
SELECT fid, entity, count(DISTINCT lang)::INT AS n_langs, avg(km) AS distance_km
FROM point_distances JOIN clean_places USING (fid) JOIN stated_terms USING (entity)
WHERE kind = 'label' AND term = place_name AND km <= 100
  AND list_contains(string_split('en es sv de fr pt it da pl cz sk hu lt et lv no nl fi', ' '), lang)
GROUP BY ALL
