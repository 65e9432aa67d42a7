SELECT coalesce(nullif(regexp_extract(image, '^https?://[^/]*'), ''), 'other') AS origin,
       count(*) AS uses, count(DISTINCT image) AS images, count(DISTINCT id) AS posts,
       count(*) FILTER (starts_with(image, 'https://image.stickers.example')) AS counted
FROM (SELECT id, unnest(stickers) AS image FROM distinct_posts)
WHERE image IS NOT NULL
GROUP BY ALL
