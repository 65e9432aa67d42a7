-- What each displayed posting time of the archive and the feed means, if it can be read.
SELECT hour, try_strptime(shown.year || '-' || month || '-' || shown.day || ' ' || shown.time,
                          '%Y-%m-%d %H:%M:%S') AS posted_at
FROM (
    SELECT hour,
           regexp_extract(hour, '^[\s\pZ]*(\d\d) (\pL+) (\d{4}) à (\d\d:\d\d:\d\d)[\s\pZ]*$',
                          ['day', 'month', 'year', 'time']) AS shown,
           list_position(['janvier', 'février', 'mars', 'avril', 'mai', 'juin', 'juillet', 'août',
                          'septembre', 'octobre', 'novembre', 'décembre'], shown['month']) AS month
    FROM (SELECT hour FROM forum_posts UNION SELECT hour FROM feed_posts))
WHERE posted_at IS NOT NULL
