SELECT 'everything' AS selection, fid, place_name, link FROM places
UNION ALL
SELECT 'country', fid, place_name, link FROM places WHERE country_a3 = 'XAA'
UNION ALL
SELECT 'country_unlinked', fid, place_name, link FROM places
WHERE country_a3 = 'XAA' AND country_a2 = 'XA' AND coalesce(link, '') = ''
UNION ALL
SELECT 'shard_linked', fid, place_name, link FROM places WHERE fid % 10 IN (3, -7) AND link <> ''
