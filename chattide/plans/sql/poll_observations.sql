SELECT * EXCLUDE (viewer_count) FROM shared_observations
