-- One row per archived delivery and thing that it adds to a board.
SELECT *
FROM (
    SELECT *, unnest(CASE kind WHEN 'sticker' THEN stickers
                               WHEN 'author' THEN [auteur]
                               WHEN 'word' THEN string_split(message, ' ')
                               WHEN 'topic' THEN [topic] END) AS item
    FROM (SELECT *, unnest(['sticker', 'author', 'word', 'topic']) AS kind FROM deliveries))
WHERE CASE kind
    WHEN 'sticker' THEN starts_with(item, 'https://image.stickers.example')
    WHEN 'word' THEN length(regexp_replace(item, '[\x{10000}-\x{10FFFF}]', '..', 'g')) >= 5
    ELSE true END
