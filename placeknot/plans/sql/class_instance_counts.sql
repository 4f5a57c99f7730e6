SELECT ancestor AS class_id, count(DISTINCT entity) FILTER (obj = ancestor) AS n_direct,
       count(DISTINCT entity) AS n_total
FROM memberships
GROUP BY ancestor
