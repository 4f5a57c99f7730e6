-- Each entity's English label: the smallest, if it has several.
SELECT entity, min(term) AS label FROM stated_terms WHERE kind = 'label' AND lang = 'en' GROUP BY entity
