-- Per place and entity, the first binding of the lowest step among each step's latest usable reply.
SELECT *, count(DISTINCT step) OVER (PARTITION BY fid, entity)::INT AS n_steps
FROM reply_bindings
WHERE entity <> '' AND distance_km IS NOT NULL
  AND request_id IN (SELECT request_id FROM distinct_replies WHERE bindings IS NOT NULL
                     QUALIFY row_number() OVER (PARTITION BY fid, step ORDER BY sent_at DESC, request_id DESC) = 1)
QUALIFY row_number() OVER (PARTITION BY fid, entity ORDER BY step, binding_no) = 1
