-- The polls whose url names a thread.
SELECT *, try_cast(regexp_extract(url, '/t-([0-9]{1,18})-', 1) AS bigint) AS thread
FROM topic_polls
WHERE thread IS NOT NULL
