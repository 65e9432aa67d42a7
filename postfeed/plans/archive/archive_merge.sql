SELECT id, hour, topic, auteur, message, stickers, received_at,
       min(received_at) OVER post AS first_received_at,
       CASE WHEN bool_and(line_id IS NOT NULL) OVER post THEN 'inserted'
            WHEN line_id IS NOT NULL THEN 'updated'
            ELSE 'kept' END AS change
FROM (SELECT * FROM forum_posts UNION ALL BY NAME SELECT * FROM feed_posts)
WINDOW post AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, line_id DESC NULLS LAST) = 1
