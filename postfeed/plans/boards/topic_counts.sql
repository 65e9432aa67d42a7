SELECT topic, count(*) AS n FROM forum_posts GROUP BY topic
