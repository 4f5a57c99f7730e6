WITH keyed(check_name, key_text, version) AS (
    SELECT 'pair', fid || '@' || entity, row_id FROM match_shards
    UNION ALL SELECT 'request', fid || '@' || step, request_id FROM service_replies
    UNION ALL SELECT 'link', link, fid FROM places WHERE link <> '')
SELECT check_name, key_text, count(*) AS n_rows, count(DISTINCT version) AS n_versions
FROM keyed
GROUP BY ALL
HAVING count(*) > 1
