SELECT fid, link, entity_label, description, types, countries,
       coalesce(array_to_string(a.ext_ids, '#'), '') AS ext_ids, coalesce(array_to_string(aliases, '#'), '') AS aliases,
       population, distance_km, is_disambiguation,
       CASE WHEN list_contains(a.ext_ids, ext_id) THEN 'EQ'
            WHEN ext_id NOT IN ('', '-1') AND a.ext_ids <> [] THEN 'NE' ELSE 'Na' END AS ext_id_status,
       page_en
FROM audited_links a
