SELECT kind, item, sum(added)::bigint AS added, sum(n)::bigint AS n
FROM (
    SELECT kind, item, 0 AS added, n FROM saved_counts
    UNION ALL
    SELECT kind, item, 1, 1 FROM feed_items)
GROUP BY kind, item
