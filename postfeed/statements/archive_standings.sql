-- The four boards over the archive.
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY n DESC, item NULLS FIRST)::int AS place,
       item, n, n_once
FROM (
    SELECT kind, item, count(*) AS n, count(*) FILTER (is_first) AS n_once
    FROM archive_items
    GROUP BY ALL)
QUALIFY place <= if(kind IN ('sticker', 'word'), 15, 10)
