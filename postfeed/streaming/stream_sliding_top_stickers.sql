WITH counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(earlier) AS window_start,
           item AS sticker, count(*) AS n
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM feed_items WHERE kind = 'sticker')
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY n DESC, sticker)::int AS place,
       sticker, n
FROM counts
QUALIFY place <= 15
