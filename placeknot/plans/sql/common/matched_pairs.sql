-- The scored results of all nine steps, where step 9 counts only for the places that need it.
SELECT * FROM pair_scores
WHERE origin = 'search'
QUALIFY step < 9
     OR country IN (SELECT country FROM country_flags WHERE flag = 'always_search_labels')
     OR NOT bool_or(step = IF(ext_id = '-1', 7, 8) AND score >= 100) OVER (PARTITION BY fid)
