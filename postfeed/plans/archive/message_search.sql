SELECT id, topic, auteur, received_at, count(*) AS hits
FROM (
    SELECT *, lower(unnest(regexp_extract_all(message, '[\pL\pM\p{Nd}]+'))) AS term
    FROM distinct_posts)
WHERE term IN ('plumzard', 'quand')
GROUP BY ALL
HAVING count(DISTINCT term) = 2
