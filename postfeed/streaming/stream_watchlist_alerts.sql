WITH watched AS (SELECT auteur, min(added_at) AS watched_since FROM watched_authors GROUP BY auteur)
SELECT id, line_id, received_at, auteur, topic, message, watched_since
FROM feed_posts JOIN watched USING (auteur)
WHERE received_at >= watched_since
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, line_id) = 1
