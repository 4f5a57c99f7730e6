SELECT fid, link, distance_km, countries, triage FROM audited_links
