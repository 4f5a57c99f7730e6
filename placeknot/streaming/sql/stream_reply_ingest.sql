SELECT fid, entity, min(step) AS step, min(sent_at) AS first_seen, max(sent_at) AS last_seen,
       count(DISTINCT request_id) AS n_requests
FROM reply_bindings
WHERE entity <> ''
GROUP BY fid, entity
