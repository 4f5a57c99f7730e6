-- The terms of the match score and their sum.
WITH alike AS (
    SELECT origin, fid, entity,
           round(max(jaro_winkler) FILTER (aspect <> 'country'), 9) AS best_similarity,
           max(jaro_winkler) FILTER (aspect = 'country') AS country_similarity
    FROM pair_similarities GROUP BY ALL),
aliased AS (
    SELECT origin, fid, entity, list(folded) AS folded_aliases
    FROM (SELECT origin, fid, entity, unnest(aliases) AS text FROM pair_facts) JOIN folded_texts USING (text)
    GROUP BY ALL)
SELECT p.*, best_similarity,
       CASE WHEN place_name = entity_label THEN 'R01' WHEN lower(place_name) = lower(entity_label) THEN 'R12'
            WHEN n.folded = l.folded THEN 'R13' WHEN s.folded = l.folded THEN 'R31' WHEN a.folded = l.folded THEN 'R32'
            WHEN best_similarity = 1 THEN 'R41' WHEN best_similarity >= 0.9 THEN 'R42'
            WHEN best_similarity >= 0.8 THEN 'R43' ELSE '' END AS name_status,
       coalesce(list_contains(folded_aliases, n.folded), false) AS in_aliases,
       CASE WHEN list_contains(ext_ids, ext_id) THEN 'EQ'
            WHEN ext_id NOT IN ('', '-1') AND ext_ids <> [] THEN 'NE' ELSE 'Na' END AS ext_id_status,
       CASE link WHEN '' THEN 'Na' WHEN entity THEN 'EQ' ELSE 'NE' END AS link_status,
       CASE name_status WHEN 'R01' THEN 100 WHEN 'R12' THEN 99 WHEN 'R13' THEN 90 WHEN 'R31' THEN 60 WHEN 'R32' THEN 60
                        WHEN 'R41' THEN 50 WHEN 'R42' THEN 40 WHEN 'R43' THEN 30 ELSE 0 END AS status_points,
       10 * best_similarity AS similarity_points,
       58 * in_aliases::INT + 72 * list_contains(aliases, place_name)::INT AS alias_points,
       20 * (country_similarity - 1) AS country_points,
       CASE WHEN 'en' IN sites THEN 40 WHEN 'es' IN sites THEN -20 WHEN 'ru' IN sites THEN -40
            WHEN 'zh' IN sites THEN -60 WHEN 'ceb' IN sites THEN -1120 ELSE -120 END AS page_points,
       8 * has_population::INT + 15 * has_sister_city::INT AS prominence_points,
       CASE WHEN distance_km < 5 THEN 10 WHEN distance_km < 10 THEN 5 WHEN distance_km > 60 THEN -30
            WHEN distance_km > 30 THEN -15 WHEN distance_km > 15 THEN -5 ELSE 0 END AS distance_points,
       IF(ext_id_status = 'EQ', 40, 0) AS ext_id_points,
       CASE link_status WHEN 'EQ' THEN 15 WHEN 'Na' THEN 0
                        ELSE IF((length(link), link) > (length(entity), entity), 3, -3) END AS link_points,
       status_points + similarity_points + alias_points AS name_points,
       country_points + page_points + prominence_points + distance_points + ext_id_points + link_points AS evidence,
       round(name_points + evidence, 9) AS score
FROM pair_facts p
JOIN alike USING (origin, fid, entity) LEFT JOIN aliased USING (origin, fid, entity)
JOIN folded_texts n ON n.text = place_name JOIN folded_texts l ON l.text = entity_label
JOIN folded_texts s ON s.text = ls_name JOIN folded_texts a ON a.text = name_alt
