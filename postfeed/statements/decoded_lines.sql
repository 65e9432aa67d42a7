-- Every feed line with its post's fields, and a reason if it is invalid. DuckDB accepts trailing
-- commas and NaN and takes the first of a repeated field, so this holds for lines without those.
SELECT line_id, received_at, line,
       try_cast(post ->> 'id' AS bigint) AS id,
       post ->> 'hour' AS hour,
       post ->> 'topic' AS topic,
       post ->> 'auteur' AS auteur,
       post ->> 'message' AS message,
       if(json_type(post, 'stickers') = 'ARRAY', json_extract_string(post, '$.stickers[*]'), NULL)
           AS stickers,
       CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'empty'
            WHEN json_type(post) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(post, 'stickers') NOT IN ('ARRAY', 'NULL') THEN 'malformed'
            WHEN regexp_full_match(post ->> 'id', '[0-9]{1,18}') IS NOT TRUE THEN 'bad_id'
       END AS reason
FROM (SELECT *, if(json_valid(line), line, NULL) AS post FROM feed_lines)
