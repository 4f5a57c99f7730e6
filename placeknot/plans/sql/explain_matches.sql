SELECT fid, entity, step, score,
       COLUMNS('^(status|similarity|alias|country|page|prominence|distance|ext_id|link)_points$')::DOUBLE
FROM linked_places
