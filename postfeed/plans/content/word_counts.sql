SELECT *, row_number() OVER ranking AS place, sum(n) OVER ranking / sum(n) OVER () AS coverage
FROM (SELECT item AS word, count(*) AS n FROM archive_items WHERE kind = 'word' GROUP BY ALL)
WINDOW ranking AS (ORDER BY n DESC, word)
