WITH counts AS (
    SELECT topic, item AS word, count(*) AS n
    FROM archive_items
    WHERE is_first AND kind = 'word' AND topic IS NOT NULL
    GROUP BY ALL
), scored AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS topics,
           n * ln(count(DISTINCT topic) OVER () / topics) AS score
    FROM counts
)
SELECT topic,
       row_number() OVER (PARTITION BY topic ORDER BY round(score, 6) DESC, word)::int AS place,
       word, n, topics, score
FROM scored
QUALIFY place <= 5
