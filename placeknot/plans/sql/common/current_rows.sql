-- The latest delivered row of each feature and entity, ranked within the feature.
SELECT *, coalesce(ext_id <> '' AND contains(entity_ext_ids, '#' || ext_id || '#'), false) AS agrees,
       row_number() OVER (PARTITION BY fid ORDER BY score DESC, length(entity), entity)::INT AS candidate_rank,
       score >= 0.8::DOUBLE * max(score) OVER (PARTITION BY fid) AS near_tie
FROM latest_rows
