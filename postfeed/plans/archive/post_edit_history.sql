WITH changes AS (
    SELECT *, message IS DISTINCT FROM lag(message) OVER (PARTITION BY id ORDER BY received_at)
                  AS is_new
    FROM (SELECT DISTINCT id, received_at, message FROM forum_posts WHERE message IS NOT NULL)
), numbered AS (
    SELECT *, (sum(is_new::int) OVER (PARTITION BY id ORDER BY received_at))::int AS version
    FROM changes
), versions AS (
    SELECT id, version, message, count(*) AS deliveries, min(received_at) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to
FROM versions
QUALIFY count(*) OVER (PARTITION BY id) > 1
