WITH RECURSIVE named AS (
    SELECT rule_id, unnest(list_distinct(list_append(root_classes, direct_class))) AS class_id FROM search_rules),
-- A breadth-first search down from each named class, which keeps the first chain that reaches a class.
chains(class_id, start, chain, hops) USING KEY (class_id, start) AS (
    SELECT DISTINCT class_id, class_id, class_id, 0 FROM named
    UNION ALL
    SELECT c.class_id, child, child || '>' || arg_min(c.chain, (length(parent), parent)), min(c.hops) + 1
    FROM chains c JOIN subclass_edges ON parent = c.start
    WHERE NOT EXISTS (SELECT 1 FROM recurring.chains r WHERE r.class_id = c.class_id AND r.start = child)
    GROUP BY c.class_id, child),
admitted AS (
    SELECT DISTINCT ON (entity, class_id) entity, class_id, chain, hops
    FROM stated_claims JOIN chains ON obj = start
    WHERE prop = 'instance_of' ORDER BY entity, class_id, hops, length(start), start),
first_rules AS (SELECT entity, step, min(rule_id) AS rule_id FROM rule_passes GROUP BY entity, step)
SELECT fid, entity, coalesce(class_id, '') AS class_id, step, rule_id, coalesce(chain, '') AS chain, hops
FROM class_step_pairs JOIN first_rules USING (entity, step)
LEFT JOIN named USING (rule_id) LEFT JOIN admitted USING (entity, class_id)
