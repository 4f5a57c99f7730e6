SELECT country, obj AS country_entity, coalesce(label, obj) AS country_label, count(*) AS n_votes,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS vote_share, country_label <> country AS is_alias
FROM places JOIN stated_claims c ON c.entity = link LEFT JOIN english_labels l ON l.entity = obj
WHERE country <> '' AND prop = 'country' AND is_best
GROUP BY country, obj, label
QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, length(obj), obj) = 1
