SELECT fid, link, entity, score, deletion_reason AS reason FROM replaced_links
