WITH last_seen AS (
    SELECT url, id, topic, polled_at, poll_id
    FROM poll_entries
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, id ORDER BY polled_at DESC, poll_id DESC) = 1
)
SELECT url, id, last_seen.topic, last_seen.polled_at AS last_seen_at,
       min(later.polled_at) AS gone_at
FROM last_seen JOIN topic_polls AS later USING (url)
WHERE (later.polled_at, later.poll_id) > (last_seen.polled_at, last_seen.poll_id)
    AND len(post_ids) > 0 AND list_count(post_ids) = len(post_ids)
GROUP BY ALL
