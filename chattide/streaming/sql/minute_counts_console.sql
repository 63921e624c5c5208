SELECT * EXCLUDE (window_seconds) FROM shared_group_counts WHERE window_seconds = 60
