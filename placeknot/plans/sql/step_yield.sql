SELECT step, count(*) AS n_candidates, max(score) AS max_score, count(*) FILTER (candidate_rank = 1) AS n_best,
       count(*) FILTER (candidate_rank = 1 AND score > 75) AS n_good
FROM current_rows
GROUP BY step
