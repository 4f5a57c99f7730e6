SELECT text AS term, folded
FROM folded_texts
WHERE text <> ''
  AND text IN (SELECT place_name FROM places UNION SELECT term FROM entity_names WHERE kind IN ('label', 'alt'))
