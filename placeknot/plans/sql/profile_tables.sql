WITH rows(table_name, row) AS (
    SELECT 'places', to_json(t) FROM places t
    UNION ALL SELECT 'claims', to_json(t) FROM claims t
    UNION ALL SELECT 'entity_names', to_json(t) FROM entity_names t
    UNION ALL SELECT 'sitelinks', to_json(t) FROM sitelinks t
    UNION ALL SELECT 'coords', to_json(t) FROM coords t
    UNION ALL SELECT 'match_shards', to_json(t) FROM match_shards t),
cells AS (
    SELECT table_name, column_name, ordinal_position, row, row ->> column_name AS cell, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns LEFT JOIN rows USING (table_name)
    WHERE table_name IN ('places', 'claims', 'entity_names', 'sitelinks', 'coords', 'match_shards'))
SELECT table_name, column_name, ordinal_position AS column_no, count(row) AS n_rows, count(row) - count(cell) AS n_null,
       count(*) FILTER (cell = '') AS n_empty, (max(length(cell)) FILTER (is_text))::INT AS max_length
FROM cells
GROUP BY ALL
