SELECT fid, link, entity, score, list_contains(top, link) AS in_top_three
FROM best_rows
WHERE score > 75 AND link_status = 'NE'
