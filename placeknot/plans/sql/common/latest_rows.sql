-- The latest delivered row of each feature and entity.
SELECT * FROM match_shards
QUALIFY row_number() OVER (PARTITION BY fid, entity ORDER BY written_at DESC, row_id DESC) = 1
