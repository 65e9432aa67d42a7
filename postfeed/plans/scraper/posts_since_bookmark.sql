SELECT poll_id, pos, topic, id, bookmark FROM poll_entries WHERE id > bookmark
