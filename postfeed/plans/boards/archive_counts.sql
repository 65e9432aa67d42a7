SELECT kind, item, count(*) AS n FROM archive_items GROUP BY ALL
