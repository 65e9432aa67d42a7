WITH pauses AS (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_from, received_at AS resumed_at
    FROM feed_lines
    QUALIFY resumed_at > silent_from + INTERVAL 300 SECOND
)
SELECT silent_from, resumed_at,
       (epoch_us(resumed_at) - epoch_us(silent_from)) // 1000000 AS seconds, count(*) AS burst
FROM pauses JOIN feed_lines
    ON received_at >= resumed_at AND received_at < resumed_at + INTERVAL 60 SECOND
GROUP BY ALL
