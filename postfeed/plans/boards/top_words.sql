SELECT place, item AS word, n FROM archive_standings WHERE kind = 'word'
