-- Every name that is ever compared, and the spelling from which it is folded.
SELECT text, text AS unfolded FROM (
    SELECT unnest([place_name, name_alt, ls_name, country, place_name || ',' || country, place_name || ',' || province])
    FROM clean_places
    UNION SELECT term FROM stated_terms
    UNION SELECT unnest([entity_label, countries, '']) FROM entity_facts
    UNION SELECT unnest([place_name, entity_label, '']) FROM match_shards
    UNION SELECT unnest([entity_label, label_ru, country] || string_split(aliases, '#')) FROM reply_bindings) t(text)
