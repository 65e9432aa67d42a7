SELECT row_number() OVER (ORDER BY posts DESC, thread)::int AS place, *
FROM (
    SELECT thread, first(topic ORDER BY polled_at DESC, poll_id DESC) AS topic,
           list_unique(flatten(list(post_ids)))::bigint AS posts, count(DISTINCT topic) AS titles
    FROM thread_polls
    GROUP BY thread)
WHERE posts > 0
QUALIFY place <= 10
