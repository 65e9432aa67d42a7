WITH held AS (
    SELECT id, sticker, count(*) OVER (PARTITION BY sticker) AS posts,
           count(DISTINCT id) OVER () AS all_posts
    FROM held_stickers
), pairs AS (
    SELECT a.sticker, b.sticker AS companion, count(*) AS together,
           together * any_value(a.all_posts / (a.posts * b.posts)) AS lift
    FROM held AS a JOIN held AS b ON a.id = b.id AND a.sticker != b.sticker
    GROUP BY a.sticker, b.sticker
)
SELECT sticker,
       row_number() OVER (PARTITION BY sticker ORDER BY together DESC, companion)::int AS place,
       companion, together, lift
FROM pairs
QUALIFY place <= 5
