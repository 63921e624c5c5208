SELECT * EXCLUDE (appended_at, arrival) FROM shared_events
