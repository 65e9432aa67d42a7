WITH paused AS (
    SELECT *, coalesce(received_at > lag(received_at) OVER pasted + INTERVAL 10 MINUTE, true)
                  AS is_start
    FROM distinct_posts
    WHERE auteur IS NOT NULL AND message != ''
    WINDOW pasted AS (PARTITION BY auteur, message ORDER BY received_at, id)
), numbered AS (
    SELECT *, sum(is_start::int) OVER (PARTITION BY auteur, message ORDER BY received_at, id) AS run
    FROM paused
)
SELECT first(id ORDER BY received_at, id) AS first_id, auteur, message,
       min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS posts, count(DISTINCT topic) AS topics
FROM numbered
GROUP BY auteur, message, run
HAVING posts >= 3
