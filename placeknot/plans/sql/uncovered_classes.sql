SELECT obj AS class_id, coalesce(label, obj) AS class_label, count(DISTINCT fid) AS n_places,
       count(DISTINCT link) AS n_entities
FROM places JOIN stated_claims c ON c.entity = link LEFT JOIN english_labels l ON l.entity = obj
WHERE prop = 'instance_of' AND is_best AND link NOT IN (SELECT entity FROM rule_passes)
GROUP BY ALL
