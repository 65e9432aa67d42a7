WITH paused AS (
    SELECT *, coalesce(received_at > lag(received_at) OVER in_order + INTERVAL 30 MINUTE, true)
                  AS is_start
    FROM feed_posts
    WHERE auteur IS NOT NULL
    WINDOW in_order AS (PARTITION BY auteur ORDER BY received_at)
), numbered AS (
    SELECT *, sum(is_start::int) OVER (PARTITION BY auteur ORDER BY received_at) AS number
    FROM paused
)
SELECT auteur, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS posts, count(DISTINCT topic) AS topics
FROM numbered
GROUP BY auteur, number
