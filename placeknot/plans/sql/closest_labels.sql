-- DuckDB compares bytes. An ASCII outline of each text preselects the pairs, whose characters then become single bytes.
WITH names AS (
    SELECT fid, lower(place_name) AS name, regexp_replace(name, '[^ -~]', '?', 'g') AS outline
    FROM places WHERE place_name <> ''),
lowered AS (
    SELECT entity, lower(label) AS text, regexp_replace(text, '[^ -~]', '?', 'g') AS outline
    FROM english_labels SEMI JOIN entity_points USING (entity)),
measured AS (
    SELECT fid, entity, array_to_string(list_distinct(string_split(name || text, '')), '') AS alphabet,
           array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS bytes,
           levenshtein(translate(name, alphabet, bytes), translate(text, alphabet, bytes))::INT AS edit_distance
    FROM names JOIN lowered
      ON abs(length(name) - length(text)) <= 2 AND levenshtein(names.outline, lowered.outline) <= 2)
SELECT fid, edit_distance, count(*) AS n_entities, first(entity ORDER BY length(entity), entity) AS entity
FROM measured
GROUP BY fid, edit_distance
QUALIFY edit_distance = least(2, min(edit_distance) OVER (PARTITION BY fid))
