WITH changes AS (
    SELECT *, topic IS DISTINCT FROM lag(topic) OVER in_order AS is_new
    FROM thread_polls
    WINDOW in_order AS (PARTITION BY thread ORDER BY polled_at, poll_id)
), numbered AS (
    SELECT *, sum(is_new::int) OVER (PARTITION BY thread ORDER BY polled_at, poll_id) AS number
    FROM changes
)
SELECT thread, number::int AS version, topic, count(*) AS polls, min(polled_at) AS valid_from,
       lead(min(polled_at)) OVER (PARTITION BY thread ORDER BY number) AS valid_to
FROM numbered
GROUP BY thread, number, topic
