-- The posts that follow a post by somebody else in their topic.
SELECT topic, auteur, lag(auteur) OVER (PARTITION BY topic ORDER BY id) AS answered
FROM distinct_posts
WHERE topic IS NOT NULL
QUALIFY auteur != answered
