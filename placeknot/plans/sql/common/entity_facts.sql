-- What the graph says about every located or linked id.
WITH ids(entity) AS (
    SELECT entity FROM entity_points UNION SELECT link FROM clean_places UNION SELECT link FROM match_shards),
named AS (
    SELECT entity,
           min(term) FILTER (kind = 'label' AND lang = 'en') AS label,
           min(term) FILTER (kind = 'label' AND lang = 'ru') AS label_ru,
           min(term) FILTER (kind = 'description' AND lang = 'en') AS description,
           list(term ORDER BY term) FILTER (kind = 'alt' AND lang = 'en') AS aliases
    FROM stated_terms GROUP BY entity),
claimed AS (
    SELECT c.entity,
           string_agg(DISTINCT label, '#' ORDER BY label) FILTER (prop = 'instance_of') AS types,
           string_agg(DISTINCT label, '#' ORDER BY label) FILTER (prop = 'country') AS countries,
           list(obj ORDER BY obj) FILTER (prop = 'ext_id') AS ext_ids,
           max(try_cast(obj AS BIGINT)) FILTER (prop = 'population' AND obj SIMILAR TO '[0-9]{1,18}') AS population,
           bool_or(prop = 'sister_city') AS has_sister_city
    FROM stated_claims c LEFT JOIN english_labels l ON l.entity = c.obj
    WHERE is_best GROUP BY c.entity),
paged AS (
    SELECT entity, list(DISTINCT site) AS sites, min(url) FILTER (site = 'en') AS page_en
    FROM sitelinks WHERE url <> '' GROUP BY entity),
pointed AS (SELECT entity, count(*)::INT AS n_points FROM entity_points GROUP BY entity),
ambiguous AS (SELECT DISTINCT entity, ancestor FROM memberships WHERE is_best AND ancestor = 'Q9')
SELECT entity, coalesce(label, entity) AS entity_label, population,
       coalesce(COLUMNS(['label_ru', 'description', 'types', 'countries', 'page_en']), ''),
       coalesce(COLUMNS(['aliases', 'ext_ids', 'sites']), []),
       coalesce(has_sister_city, false) AS has_sister_city, coalesce(n_points, 0) AS n_points,
       ancestor IS NOT NULL AS is_disambiguation,
       CASE WHEN is_disambiguation THEN 'DEL-disambiguation'
            WHEN NOT list_has_any(coalesce(sites, []), ['en', 'de', 'es', 'fr', 'pt', 'ru', 'zh']) THEN 'DEL-no-page'
            WHEN n_points IS NULL THEN 'DEL-no-location' END AS deletion_reason
FROM ids LEFT JOIN named USING (entity) LEFT JOIN claimed USING (entity)
         LEFT JOIN paged USING (entity) LEFT JOIN pointed USING (entity) LEFT JOIN ambiguous USING (entity)
