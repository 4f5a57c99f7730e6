WITH exported(export_name, fid) AS (
    SELECT 'all_matches', fid FROM best_rows
    UNION ALL SELECT lower(match_status), fid FROM best_rows WHERE match_status IN ('F1_OK', 'F2_GOOD', 'F3_MEDIUM')
    UNION ALL SELECT 'link_diffs', fid FROM best_rows WHERE score > 75 AND link <> '' AND NOT list_contains(top, link)
    UNION ALL SELECT 'new_links', fid FROM best_rows WHERE is_new_link
    UNION ALL SELECT 'validated', fid FROM best_rows WHERE score > 75 AND link = entity
    UNION ALL SELECT 'name_diffs', fid FROM accent_differences
    UNION ALL SELECT 'update_list', fid FROM replaced_links)
SELECT export_name, fid, coalesce(COLUMNS(['place_name', 'entity', 'entity_label', 'description']), '')
FROM exported JOIN best_rows USING (fid)
