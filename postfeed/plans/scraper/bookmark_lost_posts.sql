WITH lost AS (
    SELECT *
    FROM poll_entries
    WHERE id > stored_id AND id NOT IN (SELECT id FROM poll_entries WHERE id > bookmark)
    QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY polled_at, poll_id) = 1
)
SELECT lost.topic, id, lost.poll_id, bookmark, blocker.poll_id AS blocking_poll_id,
       blocker.url != lost.url AS other_url
FROM lost JOIN topic_polls AS blocker
    ON blocker.topic = lost.topic AND blocker.post_ids[-1] = bookmark
QUALIFY row_number() OVER (
    PARTITION BY lost.topic, id ORDER BY blocker.polled_at, blocker.poll_id) = 1
