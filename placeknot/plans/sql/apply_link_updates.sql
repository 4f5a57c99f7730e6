WITH proposals AS (
    SELECT fid, entity FROM best_rows WHERE is_new_link UNION ALL SELECT fid, entity FROM replaced_links)
SELECT fid, link AS old_link, coalesce(entity, link) AS new_link,
       CASE WHEN link IS NULL THEN 'inserted' WHEN entity <> link THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT fid, link FROM best_rows WHERE link <> '') FULL JOIN proposals USING (fid)
