SELECT item AS sticker, count(*) AS n, count(DISTINCT id) AS posts,
       count(DISTINCT auteur) AS authors, count(DISTINCT topic) AS topics,
       min(received_at) AS first_at, max(received_at) AS last_at,
       count(*) / sum(count(*)) OVER () AS share
FROM archive_items
WHERE kind = 'sticker'
GROUP BY item
