SELECT *, length(regexp_replace(token, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::int AS units,
       units >= 5 AS counted
FROM (
    SELECT id, received_at, (generate_subscripts(tokens, 1) - 1)::int AS pos,
           unnest(tokens) AS token
    FROM (SELECT *, string_split(rtrim(message, ' '), ' ') AS tokens FROM forum_posts)
    WHERE NOT regexp_full_match(message, ' +'))
