WITH paused AS (
    SELECT item AS word, received_at,
           coalesce(received_at > lag(received_at) OVER in_order + INTERVAL 24 HOUR, true)
               AS is_start
    FROM feed_items
    WHERE kind = 'word'
    WINDOW in_order AS (PARTITION BY item ORDER BY received_at)
), since_last_start AS (
    SELECT * FROM paused
    QUALIFY received_at >= max(received_at) FILTER (is_start) OVER (PARTITION BY word)
)
SELECT word, count(*) AS n, min(received_at) AS first_at, max(received_at) AS last_at
FROM since_last_start
GROUP BY word
HAVING last_at + INTERVAL 24 HOUR >= (SELECT max(received_at) FROM feed_posts)
