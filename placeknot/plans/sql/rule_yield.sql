WITH passes AS (
    SELECT rule_id, entity, entity IN (SELECT link FROM clean_places) AS is_linked,
           count(*) OVER (PARTITION BY entity) AS n_rules
    FROM rule_passes)
SELECT rule_id, step, count(entity) AS n_entities, count(*) FILTER (is_linked) AS n_linked,
       count(*) FILTER (is_linked AND n_rules = 1) AS n_only
FROM search_rules LEFT JOIN passes USING (rule_id)
GROUP BY ALL
