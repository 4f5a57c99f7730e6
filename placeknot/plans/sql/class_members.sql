SELECT ancestor AS root_class, entity, bool_or(obj = ancestor) AS is_direct, bool_or(is_best) AS is_best
FROM memberships
WHERE ancestor IN (SELECT unnest(root_classes) FROM search_rules)
GROUP BY ALL
