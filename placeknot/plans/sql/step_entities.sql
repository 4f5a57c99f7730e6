SELECT step, entity, min(rule_id) AS first_rule FROM rule_passes GROUP BY ALL
