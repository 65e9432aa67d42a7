-- One row per entry of every poll, unreadable ones included.
SELECT *, unnest(post_ids) AS id, (generate_subscripts(post_ids, 1) - 1)::int AS pos
FROM marked_polls
