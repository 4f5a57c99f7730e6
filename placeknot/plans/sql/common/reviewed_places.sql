-- The gazetteer with the last well-formed verdict on each place as its link.
SELECT p.* REPLACE (coalesce(entity, link) AS link)
FROM places p
LEFT JOIN accepted_lines l ON is_well_formed AND fid_text = fid::TEXT AND l.place_name = coalesce(p.place_name, '')
QUALIFY row_number() OVER (PARTITION BY fid ORDER BY line_id DESC) = 1
