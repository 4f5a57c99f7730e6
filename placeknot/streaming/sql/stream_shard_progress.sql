SELECT shard, to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_failed, sum(retries)::BIGINT AS n_retries,
       sum(runtime_s) AS total_runtime_s, max(runtime_s) AS max_runtime_s
FROM distinct_replies
GROUP BY ALL
