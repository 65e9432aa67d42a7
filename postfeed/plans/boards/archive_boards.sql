SELECT kind, place, item, n, n_once FROM archive_standings
