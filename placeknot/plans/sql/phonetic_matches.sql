WITH letters AS (SELECT text, upper(regexp_replace(folded, '[^A-Za-z]', '', 'g')) AS s FROM folded_texts),
kept AS (
    SELECT text, array_to_string(
        [s[n] FOR n IN range(1, length(s) + 1) IF n = 1 OR (s[n] <> s[n - 1] AND NOT contains('AEIOU', s[n]))], '') AS k
    FROM letters),
codes AS (SELECT text, IF(length(k) > 6, left(k, 3) || right(k, 3), k) AS code FROM kept WHERE k <> ''),
remainders AS (
    SELECT fid, entity, a.code AS place_code, b.code AS entity_code, length(a.code) + length(b.code) AS total,
           [a.code[n] FOR n IN range(length(a.code), 0, -1) IF a.code[n] <> b.code[n]] AS x,
           [b.code[n] FOR n IN range(length(b.code), 0, -1) IF a.code[n] <> b.code[n]] AS y
    FROM nearby_pairs JOIN clean_places USING (fid) JOIN english_labels USING (entity)
    JOIN codes a ON a.text = place_name JOIN codes b ON b.text = label
    WHERE abs(length(a.code) - length(b.code)) < 3)
SELECT fid, entity, place_code, entity_code,
       (6 - greatest(len(x), len(y)) + len([n FOR n IN range(1, 7) IF x[n] = y[n]]))::INT AS rating
FROM remainders
WHERE rating >= CASE WHEN total <= 4 THEN 5 WHEN total <= 7 THEN 4 WHEN total <= 11 THEN 3 ELSE 2 END
