-- The good best rows whose link must be deleted.
SELECT b.*, deletion_reason
FROM best_rows b JOIN entity_facts f ON f.entity = link
WHERE score > 75 AND link <> '' AND deletion_reason IS NOT NULL
