SELECT id, hour, topic, auteur, message, stickers, line_id, received_at
FROM feed_posts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, line_id) = 1
