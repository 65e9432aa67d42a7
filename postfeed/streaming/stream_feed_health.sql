SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_lines,
       sum(strlen(line))::bigint AS n_bytes,
       count(*) FILTER (reason IS NULL) AS n_valid,
       count(*) FILTER (reason = 'empty') AS n_empty,
       count(*) FILTER (reason = 'malformed') AS n_malformed,
       count(*) FILTER (reason = 'bad_id') AS n_bad_id,
       count(reason) / count(*) AS bad_share
FROM decoded_lines
GROUP BY ALL
