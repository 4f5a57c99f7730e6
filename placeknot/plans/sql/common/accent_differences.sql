-- The validated best rows whose names differ in accents only.
SELECT b.*
FROM best_rows b
JOIN folded_texts n ON n.text = coalesce(place_name, '') JOIN folded_texts l ON l.text = coalesce(entity_label, '')
WHERE score > 75 AND link = entity AND lower(n.text) <> lower(l.text) AND n.folded = l.folded
