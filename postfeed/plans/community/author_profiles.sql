WITH activity AS (
    SELECT auteur, count(*) AS posts, count(DISTINCT topic) AS topics,
           count(DISTINCT received_at::date) AS active_days,
           min(received_at) AS first_at, max(received_at) AS last_at,
           avg(length(message)) AS mean_length
    FROM distinct_posts
    GROUP BY auteur
), tastes AS (
    SELECT auteur, sum(n) AS uses, first(item ORDER BY n DESC, item) AS favourite
    FROM (
        SELECT auteur, item, count(*) AS n
        FROM archive_items
        WHERE is_first AND kind = 'sticker'
        GROUP BY ALL)
    GROUP BY auteur
)
SELECT activity.*, coalesce(uses, 0)::bigint AS sticker_uses, favourite
FROM activity LEFT JOIN tastes ON activity.auteur IS NOT DISTINCT FROM tastes.auteur
