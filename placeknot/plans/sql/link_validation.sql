SELECT fid, coalesce(link, '') AS link, entity, score, score > 75 AND link_status = 'EQ' AS validated FROM best_rows
