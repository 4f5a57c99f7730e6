SELECT fid, entity, row_id, shard, concat(fid, '#', place_name, '#', country, '#', province, '#', ls_name) AS place_key,
       step, distance_km, score, written_at
FROM current_rows
