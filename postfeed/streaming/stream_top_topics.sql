SELECT place, item AS topic, n FROM feed_standings WHERE kind = 'topic'
