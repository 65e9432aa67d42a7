WITH visits AS (
    SELECT *,
           CASE kept_per
               WHEN 'title' THEN topic
               WHEN 'thread' THEN coalesce(
                   try_cast(regexp_extract(url, '/t-([0-9]{1,18})-', 1) AS bigint)::varchar, url)
               ELSE url END AS store_key,
           if(moves_to = 'last', post_ids[-1], list_max(post_ids)) AS reached
    FROM (
        SELECT *, unnest(['last', 'highest']) AS moves_to
        FROM (SELECT *, unnest(['title', 'thread', 'url']) AS kept_per FROM topic_polls))
), entries AS (
    SELECT kept_per, moves_to, unnest(post_ids) AS id,
           coalesce(max(reached) OVER (
               PARTITION BY kept_per, moves_to, store_key ORDER BY polled_at, poll_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS bookmark
    FROM visits
)
SELECT kept_per, moves_to, count(DISTINCT id) AS listed,
       listed - count(DISTINCT id) FILTER (id > bookmark) AS lost,
       count(*) FILTER (id > bookmark) AS sent, sent - (listed - lost) AS repeats
FROM entries
WHERE id IS NOT NULL
GROUP BY kept_per, moves_to
