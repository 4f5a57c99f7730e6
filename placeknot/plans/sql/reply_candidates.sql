SELECT fid, entity, step, request_id, distance_km, n_steps FROM reply_findings
