SELECT line_id, received_at, id, hour, topic, auteur, message, stickers FROM feed_posts
