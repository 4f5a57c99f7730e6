SELECT report::INT AS report, group_key, count(*) AS n
FROM (SELECT unnest(range(1, 13)) AS report,
             unnest([concat_ws('|', has_link, score_band, tie_band, link_status, ext_id_status),
                     score_band,
                     concat_ws('|', has_link, score_band),
                     concat_ws('|', has_link, score_band, tie_band),
                     concat_ws('|', score_band, tie_band),
                     concat_ws('|', n_top, near_ties, tie_band),
                     distance_band,
                     concat_ws('|', score_band, distance_band),
                     concat_ws('|', coalesce(scale_rank, 'NULL'), score_band),
                     concat_ws('|', coalesce(scale_rank, 'NULL'), has_link),
                     coalesce(entity_types, 'NULL'),
                     concat_ws('|', step, score_band)]) AS group_key
      FROM best_rows)
GROUP BY ALL
