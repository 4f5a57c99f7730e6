SELECT fid, link, b.entity, score FROM best_rows b JOIN entity_facts f ON f.entity = link WHERE is_disambiguation
