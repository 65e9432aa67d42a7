WITH daily AS (
    SELECT received_at::date AS posted_on, auteur, count(*) AS n FROM forum_posts GROUP BY ALL
)
SELECT day, auteur, sum(if(posted_on = day, n, 0))::bigint AS added, sum(n)::bigint AS n
FROM (SELECT DISTINCT posted_on AS day FROM daily) JOIN daily ON posted_on <= day
GROUP BY day, auteur
