SELECT place, item AS topic, n FROM archive_standings WHERE kind = 'topic'
