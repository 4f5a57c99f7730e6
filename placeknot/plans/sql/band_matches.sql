SELECT fid, has_link, link_status, ext_id_status, score_band, n_top, near_ties, tie_band, distance_band FROM best_rows
