SELECT id, first(topic ORDER BY polled_at, poll_id) AS topic,
       first(url ORDER BY polled_at, poll_id) AS url,
       min(polled_at) AS first_seen_at, count(DISTINCT poll_id) AS polls
FROM poll_entries
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM forum_posts)
GROUP BY id
