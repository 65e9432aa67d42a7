-- Every archived row, with is_first on one earliest delivery of each post.
SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at) = 1 AS is_first
FROM forum_posts
