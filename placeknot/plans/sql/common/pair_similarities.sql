-- The Jaro and Jaro-Winkler similarities of each pair. DuckDB compares bytes, so characters become single bytes first.
WITH compared AS (
    SELECT origin, fid, entity,
           unnest(['name', 'variant', 'variant', 'variant', 'variant', 'russian', 'country']) AS aspect,
           unnest([place_name, ls_name, name_alt, place_name || ',' || country, place_name || ',' || province,
                   place_name, country]) AS ours,
           unnest([entity_label, entity_label, entity_label, entity_label, entity_label,
                   IF(entity_label = entity, label_ru, ''), countries]) AS theirs
    FROM pair_facts),
recoded AS (
    SELECT ours, theirs, list_distinct(string_split(x.folded || y.folded, '')) AS alphabet,
           array_to_string([chr(n::INT) FOR n IN range(1, len(alphabet) + 1)], '') AS bytes,
           translate(x.folded, array_to_string(alphabet, ''), bytes) AS a,
           translate(y.folded, array_to_string(alphabet, ''), bytes) AS b
    FROM (SELECT DISTINCT ours, theirs FROM compared)
    JOIN folded_texts x ON x.text = ours JOIN folded_texts y ON y.text = theirs),
measured AS (
    SELECT *, IF(a = '' OR b = '', 0, jaro_similarity(a, b)) AS jaro,
           len([n FOR n IN [1, 2, 3, 4] IF n <= length(a) AND left(a, n) = left(b, n)]) AS prefix
    FROM recoded)
SELECT origin, fid, entity, aspect, a, b, jaro,
       IF(round(jaro, 9) > 0.7, jaro + 0.1::DOUBLE * prefix * (1 - jaro), jaro) AS jaro_winkler
FROM compared JOIN measured USING (ours, theirs)
