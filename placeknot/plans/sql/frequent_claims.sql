SELECT prop, obj, count(*) AS n_estimate
FROM claims
WHERE obj <> ''
GROUP BY prop, obj
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
