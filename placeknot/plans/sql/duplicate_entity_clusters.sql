WITH RECURSIVE
ids AS (SELECT entity, obj FROM stated_claims WHERE prop = 'ext_id' AND is_best AND obj NOT IN ('0', '-1')),
spots AS (SELECT * FROM entity_points JOIN english_labels USING (entity)),
joined(entity, other) AS (
    SELECT a.entity, b.entity FROM ids a JOIN ids b USING (obj)
    UNION
    SELECT a.entity, b.entity FROM spots a JOIN spots b USING (label)
    WHERE 2 * 6371.0088 * asin(least(1, sqrt(
              pow(sin(radians(b.lat - a.lat) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 5),
chained(entity, other) AS (
    SELECT * FROM joined UNION SELECT c.entity, j.other FROM chained c JOIN joined j ON j.entity = c.other)
SELECT entity, first(other ORDER BY length(other), other) AS cluster_id, count(*) AS cluster_size
FROM chained
GROUP BY entity
HAVING count(*) > 1
