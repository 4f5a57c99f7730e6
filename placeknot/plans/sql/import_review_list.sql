SELECT line_id, fid_text, place_name, entity FROM accepted_lines
