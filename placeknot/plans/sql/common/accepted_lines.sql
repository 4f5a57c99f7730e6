-- The lines of the review list that are marked ok.
SELECT line_id, f[1] AS fid_text, f[2] AS place_name, f[8] AS entity, f[8] SIMILAR TO 'Q[0-9]+' AS is_well_formed
FROM (SELECT line_id, [trim(field, ' ') FOR field IN string_split(line_text, '|')] AS f FROM review_lines)
WHERE len(f) >= 8 AND f[7] = '1'
