SELECT place, item AS word, n FROM feed_standings WHERE kind = 'word'
