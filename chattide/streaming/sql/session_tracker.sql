SELECT * FROM shared_tracked_sessions
