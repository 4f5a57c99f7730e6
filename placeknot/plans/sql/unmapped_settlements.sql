WITH lacking AS (
    SELECT entity, entity_label, countries, population,
           row_number() OVER (PARTITION BY countries ORDER BY population DESC NULLS LAST, length(entity), entity)
               AS country_rank
    FROM entity_facts
    WHERE deletion_reason IS NULL
      AND entity IN (SELECT entity FROM memberships WHERE ancestor = 'Q10')
      AND entity NOT IN (SELECT link FROM clean_places UNION SELECT entity FROM link_places WHERE score > 75)),
nearest AS (
    SELECT DISTINCT ON (entity) entity, fid AS nearest_fid, km AS distance_km
    FROM point_distances ORDER BY entity, round(km, 6), fid, km)
SELECT * FROM lacking LEFT JOIN nearest USING (entity)
