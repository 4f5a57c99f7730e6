SELECT fid, link, ids[1] AS ext_id
FROM (SELECT fid, link, [id FOR id IN ext_ids IF id NOT IN ('0', '-1')] AS ids
      FROM audited_links WHERE triage = '' AND ext_id IN ('', '-1'))
WHERE len(ids) = 1
