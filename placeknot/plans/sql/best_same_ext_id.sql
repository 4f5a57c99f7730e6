SELECT fid, agreeing_entity AS entity, agreeing_score AS score, b.entity AS best_entity,
       rival_entity IS NOT NULL AS is_rival
FROM best_rows b
WHERE agreeing_entity IS NOT NULL
