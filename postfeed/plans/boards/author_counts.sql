SELECT auteur, count(*) AS n FROM forum_posts GROUP BY auteur
