SELECT * FROM forum_posts WHERE len(stickers) > 0
