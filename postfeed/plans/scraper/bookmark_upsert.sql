WITH moved AS (
    SELECT topic, max(post_ids[-1]) AS reached
    FROM marked_polls
    WHERE post_ids[-1] > stored_id
    GROUP BY topic
)
SELECT topic, coalesce(reached, bookmarks.last_id) AS last_id, bookmarks.last_id AS previous_id,
       CASE WHEN previous_id IS NULL THEN 'inserted'
            WHEN reached IS NULL THEN 'kept'
            ELSE 'updated' END AS change
FROM bookmarks FULL JOIN moved USING (topic)
