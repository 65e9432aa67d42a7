SELECT place, item AS auteur, n FROM feed_standings WHERE kind = 'author'
