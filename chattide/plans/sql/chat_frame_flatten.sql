SELECT * EXCLUDE ("timestamp", fragments) FROM shared_chat
