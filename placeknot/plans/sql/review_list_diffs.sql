SELECT line_id, fid, l.entity AS reviewed_entity, b.entity, score, distance_km
FROM accepted_lines l JOIN best_rows b ON fid_text = fid::TEXT AND l.place_name = coalesce(b.place_name, '')
WHERE score > 60 AND distance_km < 50 AND l.entity <> b.entity AND fid <> 1775
