-- Every place with the facts about its link and the verdict on it.
WITH measured AS (
    SELECT fid, avg(km) AS km FROM point_distances JOIN clean_places USING (fid) WHERE entity = link GROUP BY fid)
SELECT p.*, f.*, coalesce(km, -1) AS distance_km,
       CASE WHEN link = '' THEN ''
            WHEN deletion_reason IS NOT NULL THEN deletion_reason
            WHEN km > 50 AND countries <> country
                 AND countries NOT IN (SELECT country FROM country_flags WHERE flag = 'name_exempt')
                 THEN 'DEL/WARN-country'
            WHEN km > 500 THEN 'DEL/WARN-500'
            WHEN km > 100 THEN 'DEL/WARN-100'
            WHEN km > 50 THEN 'WARN-50'
            ELSE '' END AS triage
FROM clean_places p JOIN entity_facts f ON entity = link LEFT JOIN measured USING (fid)
