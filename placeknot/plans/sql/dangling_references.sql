WITH pointers(origin, unknown_id, referrer) AS (
    SELECT 'link', link, fid::TEXT FROM places
    UNION ALL
    SELECT prop, obj, entity FROM claims
    WHERE prop IN ('instance_of', 'subclass_of', 'country', 'sister_city', 'has_capital', 'capital_of'))
SELECT origin, unknown_id, count(DISTINCT referrer) AS n_referrers
FROM pointers
WHERE unknown_id <> ''
  AND unknown_id NOT IN (SELECT entity FROM claims UNION SELECT entity FROM entity_names
                         UNION SELECT entity FROM sitelinks UNION SELECT entity FROM coords)
GROUP BY ALL
