WITH RECURSIVE uses AS (
    SELECT *, if(topic IS NULL, NULL, lag(auteur) OVER (PARTITION BY sticker, topic ORDER BY id))
                  AS source
    FROM held_stickers
    WHERE auteur IS NOT NULL
), adoptions AS (
    SELECT sticker, auteur, id AS first_id, source
    FROM uses
    QUALIFY id = min(id) OVER (PARTITION BY sticker, auteur)
), traced AS (
    SELECT *, auteur AS origin, 0 AS depth FROM adoptions WHERE source IS NULL
    UNION ALL
    SELECT adoptions.*, origin, depth + 1
    FROM adoptions JOIN traced
        ON traced.sticker = adoptions.sticker AND traced.auteur = adoptions.source
)
SELECT * FROM traced
