WITH facts AS (
    SELECT entity, 'name_' || lang AS field, term AS text FROM stated_terms WHERE kind = 'label'
    UNION ALL SELECT entity, 'page_' || site, url FROM sitelinks),
wide AS (
    PIVOT facts
    ON field IN ('name_en', 'name_de', 'name_es', 'name_fr', 'name_pt', 'name_ru', 'name_zh',
                 'page_en', 'page_de', 'page_es', 'page_fr', 'page_pt', 'page_ru', 'page_zh', 'page_ceb')
    USING min(text) GROUP BY entity)
SELECT fid, link, coalesce(COLUMNS('^(name|page)_'), '')
FROM (SELECT fid, link FROM places WHERE link <> '') LEFT JOIN wide ON entity = link
