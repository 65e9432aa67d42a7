SELECT hour_start, topic,
       count(*) FILTER (received_at < hour_start + INTERVAL 70 MINUTE) AS on_time,
       count(*) - on_time AS late
FROM (
    SELECT *, date_trunc('hour', posted_at) AS hour_start
    FROM feed_posts JOIN posting_times USING (hour))
GROUP BY hour_start, topic
