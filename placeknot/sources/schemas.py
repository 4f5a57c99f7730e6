"""The declared schemas of the input tables."""

SCHEMAS = {
    "places": """
        fid BIGINT, place_name STRING, name_alt STRING, name_ascii STRING, ls_name STRING,
        country STRING, province STRING, sovereign STRING, country_a3 STRING, country_a2 STRING,
        feature_class STRING, link STRING, ext_id_raw STRING, registry_id BIGINT,
        scale_rank INT, label_rank INT, nat_scale INT, lon DOUBLE, lat DOUBLE""",
    "claims": "entity STRING, prop STRING, obj STRING, claim_rank STRING",
    "entity_names": "entity STRING, lang STRING, kind STRING, term STRING",
    "sitelinks": "entity STRING, site STRING, url STRING",
    "coords": "entity STRING, lon DOUBLE, lat DOUBLE",
    "search_rules": """
        rule_id BIGINT, step INT, direct_class STRING, root_classes ARRAY<STRING>, has_prop STRING,
        in_country STRING, label_lang STRING, not_classes ARRAY<STRING>, not_prop STRING""",
    "country_flags": "country STRING, flag STRING",
    "script_labels": "entity STRING, lang STRING, term STRING",
    "spellings": "glyph STRING, latin STRING, script STRING",
    "review_lines": "line_id BIGINT, line_text STRING",
    "service_replies": """
        request_id BIGINT, shard INT, fid BIGINT, step INT, radius_km INT, sent_at TIMESTAMP,
        retries INT, runtime_s DOUBLE, http_status INT, body STRING""",
    "match_shards": """
        row_id BIGINT, shard INT, fid BIGINT, place_name STRING, country STRING, province STRING, ls_name STRING,
        scale_rank STRING, link STRING, ext_id STRING, entity STRING, entity_label STRING, description STRING,
        entity_types STRING, entity_country STRING, entity_ext_ids STRING, page_en STRING,
        distance_km DOUBLE, step INT, score DOUBLE, written_at TIMESTAMP""",
}
