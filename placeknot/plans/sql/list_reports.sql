WITH strong AS (
    SELECT *, concat(fid, '#', place_name, '#', country, '#', province, '#', ls_name) AS place_key
    FROM best_rows WHERE score > 120)
SELECT 'link_diffs' AS list_name, fid,
       concat(place_key, '|', link, '|', entity, '|', entity_label, '|', description) AS line_text
FROM strong WHERE link_status = 'NE'
UNION ALL
SELECT 'new_links', fid,
       concat(place_key, '|', link, '|', place_name, '|', country, '|', province, '|', entity, '|', entity_label, '|',
              description, '|', entity_types, '|', entity_country, '|', page_en)
FROM strong WHERE link_status = 'Na' AND distance_km < 15 AND near_ties = 1
