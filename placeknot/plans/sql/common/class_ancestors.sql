-- Every class that occurs anywhere, with all classes that it is under.
WITH RECURSIVE walk(class_id, ancestor) AS (
    SELECT id, id FROM (SELECT obj FROM stated_claims WHERE prop = 'instance_of'
                        UNION SELECT unnest([child, parent]) FROM subclass_edges) classes(id)
    UNION
    SELECT class_id, parent FROM walk JOIN subclass_edges ON ancestor = child)
SELECT * FROM walk
