-- The distinct valid points of each entity.
SELECT DISTINCT * FROM coords WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
