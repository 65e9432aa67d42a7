SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY n DESC, sticker)::int AS place,
       sticker, n, n / sum(n) OVER (PARTITION BY topic) AS share
FROM (
    SELECT topic, item AS sticker, count(*) AS n
    FROM archive_items
    WHERE is_first AND kind = 'sticker' AND topic IS NOT NULL
    GROUP BY ALL)
QUALIFY place <= 3
