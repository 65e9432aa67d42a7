WITH counts AS (
    SELECT received_at::date AS day, item AS word, count(*) AS n
    FROM archive_items
    WHERE is_first AND kind = 'word'
    GROUP BY ALL
), scored AS (
    SELECT today.day, today.word, today.n, coalesce(sum(earlier.n), 0)::bigint AS n_before,
           7 * (today.n + 1) / (n_before + 7) AS score
    FROM counts AS today LEFT JOIN counts AS earlier
        ON earlier.word = today.word AND earlier.day BETWEEN today.day - 7 AND today.day - 1
    GROUP BY today.day, today.word, today.n
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY score DESC, word)::int AS place,
       word, n, n_before, score
FROM scored
WHERE n >= 3 AND score > 1
QUALIFY place <= 15
