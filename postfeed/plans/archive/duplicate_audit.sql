SELECT id, count(*) AS copies, count(DISTINCT received_at) AS deliveries,
       min(received_at) AS first_at, max(received_at) AS last_at,
       count(DISTINCT topic) AS titles, count(DISTINCT message) AS messages,
       CASE WHEN deliveries = 1 THEN 'stored_twice'
            WHEN titles > 1 THEN 'renamed'
            WHEN messages > 1 THEN 'edited'
            ELSE 'resent' END AS cause
FROM forum_posts
GROUP BY id
HAVING copies > 1
