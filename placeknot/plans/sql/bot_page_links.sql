SELECT DISTINCT fid, link, url AS page_ceb
FROM places JOIN sitelinks ON entity = link
WHERE site = 'ceb' AND url <> ''
  AND link NOT IN (SELECT entity FROM sitelinks WHERE site IN ('en', 'es', 'ru') AND url <> '')
