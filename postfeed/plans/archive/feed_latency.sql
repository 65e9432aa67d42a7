WITH lags AS (
    SELECT received_at::date AS day,
           floor((epoch_us(received_at) - epoch_us(posted_at)) / 1e6)::bigint AS lag
    FROM distinct_posts LEFT JOIN posting_times USING (hour)
), daily AS (
    SELECT day, count(*) AS posts, count(*) - count(lag) AS unreadable,
           count(*) FILTER (lag < 0) AS early, count(*) FILTER (lag > 600) AS late,
           list(lag ORDER BY lag) FILTER (lag IS NOT NULL) AS sorted
    FROM lags
    GROUP BY day
)
SELECT * EXCLUDE (sorted), sorted[(len(sorted) + 1) // 2] AS p50_s,
       sorted[(99 * len(sorted) + 99) // 100] AS p99_s, sorted[-1] AS max_s
FROM daily
