SELECT date_trunc('hour', polled_at) AS hour_start, count(*) AS polls,
       count(*) FILTER (sends = 0) AS idle_polls,
       count(*) FILTER (len(post_ids) > 0 AND post_ids[-1] IS NULL) AS stuck_polls,
       sum(len(post_ids))::bigint AS entries,
       sum(len([id FOR id IN post_ids IF id IS NULL]))::bigint AS failed,
       sum(sends)::bigint AS sent
FROM (SELECT *, len([id FOR id IN post_ids IF id > bookmark]) AS sends FROM marked_polls)
GROUP BY ALL
