-- Every name that is ever compared, with its accent-free spelling.
WITH decomposed AS (
    SELECT text, array_to_string(
        [IF(unicode(c) BETWEEN 192 AND 591, strip_accents(c), c) FOR c IN string_split(unfolded, '')], '') AS bare
    FROM compared_texts),
spelt AS (
    SELECT text,
           translate(regexp_replace(bare, '[\x{300}-\x{36f}]', '', 'g'), 'øłđðıØŁĐÐ' || chr(160), 'olddiOLDD ') AS s
    FROM decomposed)
SELECT text, s.replace('ß', 'ss').replace('æ', 'ae').replace('œ', 'oe').replace('þ', 'th')
              .replace('Æ', 'AE').replace('Œ', 'OE').replace('Þ', 'Th') AS folded
FROM spelt
