SELECT entity, entity_label, label_ru, description, types, countries,
       coalesce(array_to_string(ext_ids, '#'), '') AS ext_ids, coalesce(array_to_string(aliases, '#'), '') AS aliases,
       coalesce(array_to_string(list_sort(list_intersect(sites, ['en', 'es', 'ru', 'zh', 'ceb'])), '#'), '') AS sites,
       population, has_sister_city, n_points
FROM entity_facts
WHERE n_points > 0
