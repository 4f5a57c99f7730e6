SELECT fid, entity, damerau_levenshtein(a, b)::INT AS damerau,
       len([n FOR n IN range(1, greatest(length(a), length(b)) + 1) IF a[n] <> b[n]])::INT AS hamming
FROM pair_similarities
WHERE origin = 'nearby' AND aspect = 'name'
