SELECT up.class_id, first(up.ancestor ORDER BY length(up.ancestor), up.ancestor) AS cycle_id, count(*) AS cycle_size
FROM class_ancestors up JOIN class_ancestors back ON back.class_id = up.ancestor AND back.ancestor = up.class_id
GROUP BY up.class_id
HAVING count(*) > 1 OR up.class_id IN (SELECT child FROM subclass_edges WHERE child = parent)
