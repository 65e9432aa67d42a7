SELECT place, item AS sticker, n FROM archive_standings WHERE kind = 'sticker'
