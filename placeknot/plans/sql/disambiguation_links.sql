SELECT fid, place_name, country, link FROM places JOIN entity_facts ON entity = link WHERE is_disambiguation
