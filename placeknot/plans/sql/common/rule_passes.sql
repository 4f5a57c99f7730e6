-- Each rule with each entity that passes it.
WITH stated AS (
    SELECT entity,
           coalesce(list(obj) FILTER (prop = 'instance_of'), []) AS classes,
           coalesce(list(obj) FILTER (prop = 'instance_of' AND is_best), []) AS best_classes,
           coalesce(list(obj) FILTER (prop = 'country'), []) AS countries,
           coalesce(list(prop) FILTER (is_best), []) AS best_props
    FROM stated_claims GROUP BY entity),
above AS (SELECT entity, list(ancestor) AS ancestors FROM memberships GROUP BY entity),
labelled AS (SELECT entity, list(lang) AS langs FROM stated_terms WHERE kind = 'label' GROUP BY entity)
SELECT rule_id, step, entity
FROM stated LEFT JOIN above USING (entity) LEFT JOIN labelled USING (entity)
JOIN search_rules
  ON (direct_class IS NULL OR list_contains(classes, direct_class))
 AND list_has_all(coalesce(ancestors, []), root_classes)
 AND (has_prop IS NULL OR list_contains(best_props, has_prop))
 AND (in_country IS NULL OR list_contains(countries, in_country))
 AND (label_lang IS NULL OR list_contains(langs, label_lang))
 AND NOT list_has_any(best_classes, not_classes)
 AND (not_prop IS NULL OR NOT list_contains(best_props, not_prop))
