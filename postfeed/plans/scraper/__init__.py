"""Jobs that process scraper data: listings, topic pages, the poll log and bookmarks."""
