-- The compared names with each listed glyph replaced by its Latin spelling.
SELECT text, string_agg(coalesce(latin, c), '' ORDER BY n) AS unfolded
FROM (SELECT text, unnest(string_split(text, '')) AS c, generate_subscripts(string_split(text, ''), 1) AS n
      FROM compared_texts)
LEFT JOIN spellings ON glyph = c
GROUP BY text
