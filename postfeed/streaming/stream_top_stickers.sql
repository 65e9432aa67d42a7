SELECT place, item AS sticker, n FROM feed_standings WHERE kind = 'sticker'
