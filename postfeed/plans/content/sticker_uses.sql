SELECT *, starts_with(sticker, 'https://image.stickers.example') AS hosted
FROM (
    SELECT id, received_at, topic, auteur, (generate_subscripts(stickers, 1) - 1)::int AS pos,
           unnest(stickers) AS sticker
    FROM forum_posts)
WHERE sticker IS NOT NULL
