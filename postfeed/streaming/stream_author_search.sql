SELECT line_id, id,
       array_to_string([coalesce(part, 'null')
                        FOR part IN list_concat([hour, topic, auteur, message], stickers)], chr(10))
           AS rendered
FROM feed_posts
WHERE auteur = 'zorbu_lacet9'
