SELECT fid, link AS old_link, coalesce(entity, link) AS new_link, line_id, old_link <> new_link AS changed
FROM clean_places p
LEFT JOIN accepted_lines l ON is_well_formed AND fid_text = fid::TEXT AND l.place_name = p.place_name
QUALIFY row_number() OVER (PARTITION BY fid ORDER BY line_id DESC) = 1
