SELECT line_id, received_at, line, reason FROM decoded_lines WHERE reason IS NOT NULL
