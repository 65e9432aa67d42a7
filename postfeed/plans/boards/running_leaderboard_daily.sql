WITH daily AS (
    SELECT received_at::date AS seen_on, kind, item, count(*) AS n FROM archive_items GROUP BY ALL
), days AS (
    SELECT seen_on AS day, lag(seen_on) OVER (ORDER BY seen_on) AS day_before
    FROM daily
    GROUP BY seen_on
), totals AS (
    SELECT day, day_before, kind, item, sum(n)::bigint AS n
    FROM days JOIN daily ON seen_on <= day
    GROUP BY ALL
), boards AS (
    SELECT *, row_number() OVER (PARTITION BY day, kind ORDER BY n DESC, item NULLS FIRST)::int
                  AS place
    FROM totals
    QUALIFY place <= if(kind IN ('sticker', 'word'), 15, 10)
)
SELECT today.day, today.kind, today.place, today.item, today.n, earlier.place AS previous_place
FROM boards AS today LEFT JOIN boards AS earlier
    ON earlier.day = today.day_before AND earlier.kind = today.kind
    AND earlier.item IS NOT DISTINCT FROM today.item
