WITH truths AS (
    SELECT fid_text, arg_max(entity, line_id) AS truth FROM accepted_lines WHERE is_well_formed GROUP BY fid_text),
reviewed AS (SELECT score, entity = truth AS is_right FROM best_rows JOIN truths ON fid_text = fid::TEXT)
SELECT threshold, count(score) AS n_reviewed, count(*) FILTER (score > threshold) AS n_proposed,
       count(*) FILTER (score > threshold AND is_right) AS n_right,
       n_right / nullif(n_proposed, 0) AS precision_rate, n_right / nullif(n_reviewed, 0) AS recall_rate
FROM unnest([30, 60, 75, 90, 120, 150]) t(threshold) LEFT JOIN reviewed ON true
GROUP BY threshold
