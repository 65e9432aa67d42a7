-- The post of every valid feed line.
SELECT * EXCLUDE (line, reason) FROM decoded_lines WHERE reason IS NULL
