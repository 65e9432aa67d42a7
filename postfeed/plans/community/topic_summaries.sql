SELECT topic, count(*) AS posts, count(DISTINCT auteur) AS authors,
       first(auteur ORDER BY id) AS first_author, first(auteur ORDER BY id DESC) AS last_author,
       min(received_at) AS first_at, max(received_at) AS last_at, max(in_hour) AS peak_hour_posts
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY topic ORDER BY epoch_us(received_at)
        RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS in_hour
    FROM distinct_posts)
GROUP BY topic
