-- Each archived post with each different hosted sticker that it holds.
SELECT DISTINCT id, topic, auteur, item AS sticker
FROM archive_items
WHERE is_first AND kind = 'sticker'
