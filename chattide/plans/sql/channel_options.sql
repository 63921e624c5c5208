SELECT DISTINCT channel_name FROM stream_sessions ORDER BY channel_name NULLS LAST LIMIT 50
