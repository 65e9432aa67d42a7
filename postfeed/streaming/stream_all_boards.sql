SELECT kind, place, item, n FROM feed_standings
