SELECT place, item AS auteur, n FROM archive_standings WHERE kind = 'author'
