SELECT fid, concat_ws('#', fid, place_name, country, province, ls_name) AS place_key, ext_id,
       ((fid % 10 + 10) % 10)::INT AS shard,
       CASE WHEN link SIMILAR TO 'Q[0-9]{1,18}' THEN link[2:]::BIGINT END AS link_number,
       CASE WHEN NOT is_located THEN 'bad_point' WHEN place_name = '' THEN 'no_name'
            WHEN link <> '' AND link_number IS NULL THEN 'bad_link' ELSE '' END AS problem
FROM clean_places
