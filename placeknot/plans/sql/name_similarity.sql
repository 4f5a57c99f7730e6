-- ends[k + 1] is the earliest position in b at which a common subsequence of length k can end.
WITH RECURSIVE names AS (SELECT * FROM pair_similarities WHERE origin = 'nearby' AND aspect = 'name'),
scan(a, b, done, ends) AS (
    SELECT DISTINCT a, b, 0, [0::BIGINT] FROM names
    UNION ALL
    SELECT a, b, done + 1,
           [0] || list_filter(
               [least(ends[k + 1], ends[k] + nullif(instr(b[ends[k] + 1:], a[done + 1]), 0))
                FOR k IN range(1, len(ends) + 1)],
               lambda position: position IS NOT NULL)
    FROM scan WHERE done < length(a))
SELECT fid, entity, levenshtein(a, b)::INT AS edit_distance,
       IF(a || b = '', 1, 2 * (len(ends) - 1) / length(a || b)) AS ratio, jaro, jaro_winkler
FROM names JOIN scan USING (a, b)
WHERE done = length(a)
