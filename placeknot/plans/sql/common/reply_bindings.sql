-- The bindings of the usable replies; distance_km is null unless it is a plain decimal.
WITH numbered AS (
    SELECT request_id, fid, step, sent_at,
           unnest(bindings) AS b, (generate_subscripts(bindings, 1) - 1)::INT AS binding_no
    FROM distinct_replies),
texts AS (
    SELECT *, split_part(b ->> '$.place.value', '/', 5) AS entity, b ->> '$.distance.value' AS distance,
           b ->> '$.label.value' AS entity_label, b ->> '$.label_ru.value' AS label_ru,
           b ->> '$.description.value' AS description, b ->> '$.country.value' AS country,
           b ->> '$.aliases.value' AS aliases, b ->> '$.ext_ids.value' AS ext_ids,
           b ->> '$.population.value' AS population, b ->> '$.sister_city.value' AS sister_city,
           b ->> '$.page_en.value' AS page_en
    FROM numbered)
SELECT request_id, fid, step, sent_at, binding_no,
       coalesce(COLUMNS(* EXCLUDE (request_id, fid, step, sent_at, binding_no, b)), ''),
       CASE WHEN distance SIMILAR TO '-?[0-9]+(\.[0-9]+)?' THEN distance::DOUBLE END AS distance_km,
       [site FOR site IN ['en', 'es', 'ru', 'zh', 'ceb'] IF (b ->> ('$.page_' || site || '.value')) <> ''] AS sites
FROM texts
