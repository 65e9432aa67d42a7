SELECT coalesce(day_number, -1)::int AS weekday, coalesce(hour_number, -1)::int AS hour_of_day,
       count(*) AS posts, count(DISTINCT auteur) AS authors, count(DISTINCT topic) AS topics,
       count(*) FILTER (len(stickers) > 0) AS with_stickers
FROM (
    SELECT *, isodow(received_at) AS day_number, hour(received_at) AS hour_number
    FROM distinct_posts)
GROUP BY CUBE (day_number, hour_number)
HAVING posts > 0
