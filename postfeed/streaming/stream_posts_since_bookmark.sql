SELECT poll_id, pos, topic, id FROM poll_entries WHERE id > bookmark
