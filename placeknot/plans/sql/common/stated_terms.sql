-- The distinct names that have a text.
SELECT DISTINCT * FROM entity_names WHERE term <> ''
