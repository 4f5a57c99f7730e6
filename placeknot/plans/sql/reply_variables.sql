WITH results AS (SELECT step, unnest(bindings) AS b FROM distinct_replies),
totals AS (SELECT step, count(*) AS n_all FROM results GROUP BY step),
entries AS (SELECT step, unnest(map_entries(b::MAP(TEXT, JSON))) AS e FROM results WHERE json_type(b) = 'OBJECT'),
held AS (
    SELECT step, e.key AS variable, coalesce(e.value ->> '$.type', '') AS value_type,
           coalesce(e.value ->> '$.value', '') AS content
    FROM entries)
SELECT step, variable, value_type, count(*) AS n_bindings, count(*) FILTER (content = '') AS n_empty,
       count(*) FILTER (content SIMILAR TO '-?[0-9]+(\.[0-9]+)?') AS n_numeric, count(*) / n_all AS coverage
FROM held JOIN totals USING (step)
GROUP BY step, variable, value_type, n_all
