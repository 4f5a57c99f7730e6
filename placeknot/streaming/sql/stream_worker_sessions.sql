WITH spaced AS (
    SELECT shard, sent_at,
           epoch_us(sent_at) - epoch_us(lag(sent_at) OVER (PARTITION BY shard ORDER BY sent_at)) AS silence_us
    FROM distinct_replies),
numbered AS (
    SELECT *, count(*) FILTER (silence_us > 2000000000) OVER (PARTITION BY shard ORDER BY sent_at) AS session_no
    FROM spaced)
SELECT shard, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS n_requests
FROM numbered
GROUP BY shard, session_no
