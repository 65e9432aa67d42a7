-- Each archived post once, as it was first delivered.
SELECT * EXCLUDE (is_first) FROM deliveries WHERE is_first
