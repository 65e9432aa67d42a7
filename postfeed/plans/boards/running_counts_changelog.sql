SELECT *, (sum(added) OVER (PARTITION BY word ORDER BY hour_start))::bigint AS n
FROM (
    SELECT date_trunc('hour', received_at) AS hour_start, item AS word, count(*) AS added
    FROM archive_items
    WHERE kind = 'word'
    GROUP BY ALL)
