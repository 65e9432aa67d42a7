SELECT * FROM forum_posts WHERE auteur = 'zorbu_lacet9'
