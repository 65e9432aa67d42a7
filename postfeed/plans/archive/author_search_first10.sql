SELECT row_number() OVER (ORDER BY id, received_at)::int AS place, *, count(*) OVER () AS total
FROM forum_posts
WHERE auteur = 'zorbu_lacet9'
QUALIFY place <= 10
