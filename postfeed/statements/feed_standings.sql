-- The four boards over the feed.
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY n DESC, item NULLS FIRST)::int AS place,
       item, n
FROM (SELECT kind, item, count(*) AS n FROM feed_items GROUP BY ALL)
QUALIFY place <= if(kind IN ('sticker', 'word'), 15, 10)
