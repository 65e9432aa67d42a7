-- Every poll with its title's stored bookmark, and the bookmark as it stood before the poll.
SELECT topic_polls.*, coalesce(last_id, 0) AS stored_id,
       greatest(stored_id, max(post_ids[-1]) OVER (
           PARTITION BY topic ORDER BY polled_at, poll_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS bookmark
FROM topic_polls LEFT JOIN bookmarks USING (topic)
