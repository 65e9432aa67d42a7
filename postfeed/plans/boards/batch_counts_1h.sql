SELECT *, (sum(n) OVER (PARTITION BY batch_start))::bigint AS batch_total
FROM (
    SELECT date_trunc('hour', received_at) AS batch_start, topic, count(*) AS n
    FROM forum_posts
    GROUP BY ALL)
