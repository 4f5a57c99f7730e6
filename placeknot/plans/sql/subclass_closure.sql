WITH RECURSIVE walk(class_id, ancestor, hops) USING KEY (class_id, ancestor) AS (
    SELECT DISTINCT id, id, 0 FROM (SELECT unnest([child, parent]) AS id FROM subclass_edges)
    UNION ALL
    SELECT DISTINCT w.class_id, parent, w.hops + 1
    FROM walk w JOIN subclass_edges ON w.ancestor = child
    ANTI JOIN recurring.walk seen ON seen.class_id = w.class_id AND seen.ancestor = parent)
SELECT * FROM walk
