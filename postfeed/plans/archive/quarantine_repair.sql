WITH braces AS (
    SELECT line_id, received_at, line, unnest(range(1, length(line) + 1)) AS place
    FROM decoded_lines
    WHERE reason = 'malformed'
), objects AS (
    SELECT line_id, a.received_at, a.place AS opens, b.place AS closes,
           a.line[a.place:b.place] AS text
    FROM (SELECT * FROM braces WHERE line[place] = '{') a
    JOIN (SELECT * FROM braces WHERE line[place] = '}') b USING (line_id)
    WHERE a.place < b.place AND json_valid(a.line[a.place:b.place])
), retried AS (
    SELECT line_id, received_at,
           regexp_replace(text, '("stickers"\s*:\s*)("(?:[^"\\]|\\.)*")', '\1[\2]', 'g') AS mended,
           if(json_valid(mended), mended, NULL) AS post
    FROM objects own
    WHERE NOT EXISTS (
        FROM objects WHERE line_id = own.line_id AND opens < own.opens AND closes > own.opens)
), repaired AS (
    SELECT line_id, received_at, try_cast(post ->> 'id' AS bigint) AS id, post ->> 'hour' AS hour,
           post ->> 'topic' AS topic, post ->> 'auteur' AS auteur, post ->> 'message' AS message,
           if(json_type(post, 'stickers') = 'ARRAY', post ->> '$.stickers[*]', NULL) AS stickers
    FROM retried
    WHERE json_type(post) = 'OBJECT' AND regexp_full_match(post ->> 'id', '[0-9]{1,18}')
        AND coalesce(json_type(post, 'stickers'), 'NULL') IN ('ARRAY', 'NULL')
)
SELECT *, id NOT IN (SELECT id FROM feed_posts) AS is_missing FROM repaired
