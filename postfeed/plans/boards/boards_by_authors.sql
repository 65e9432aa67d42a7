SELECT kind,
       row_number() OVER (PARTITION BY kind ORDER BY authors DESC, item NULLS FIRST)::int AS place,
       item, authors, n, top_author_share
FROM (
    SELECT kind, item, count(*) AS authors, sum(uses)::bigint AS n,
           max(uses) / sum(uses) AS top_author_share
    FROM (
        SELECT kind, item, auteur, count(*) AS uses
        FROM archive_items
        WHERE kind != 'author' AND auteur IS NOT NULL
        GROUP BY ALL)
    GROUP BY kind, item)
QUALIFY place <= if(kind = 'topic', 10, 15)
