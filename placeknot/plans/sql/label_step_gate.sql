SELECT fid, gate_step, step_max,
       step_max < 100 OR EXISTS (FROM country_flags f WHERE flag = 'always_search_labels' AND f.country = gated.country)
           AS search_labels
FROM (SELECT fid, b.country, gate_step, greatest(-1000, max(score) FILTER (step = gate_step)) AS step_max
      FROM (SELECT fid, country, IF(ext_id = '-1', 7, 8) AS gate_step FROM best_rows) b JOIN current_rows USING (fid)
      GROUP BY ALL) gated
