"""Table names and schemas for the raw inputs and the stored tables."""

COLLECTORS = "collectors"
POLLS = "live_polls"
FRAMES = "chat_frames"
TOPIC = "chat_topic"
MESSAGES = "chat_messages"
SESSIONS = "stream_sessions"
MINUTE_RATES = "messages_per_minute"
FIVE_SECOND_RATES = "messages_every_five_seconds"
IMPORTED_MESSAGES = "imported_messages"
CHATTER_LABELS = "chatter_labels"

STORED_TABLES = (SESSIONS, MESSAGES, MINUTE_RATES, FIVE_SECOND_RATES)

# Partition column of the serving tables.
PART = "part"

_RATE_SCHEMA = (
    "channel_id string, channel_name string, stream_id string, start_window timestamp, "
    "end_window timestamp, message_count bigint, updated_at timestamp"
)

SCHEMAS = {
    COLLECTORS: "collector_id bigint, login_list string, http_status int, body string",
    POLLS: (
        "poll_id bigint, collector_id bigint, polled_at timestamp, channel_ids array<string>, "
        "http_status int, body string"
    ),
    FRAMES: "frame_id bigint, collector_id bigint, received_at timestamp, frame string",
    TOPIC: (
        "record_offset bigint, topic_partition bigint, appended_at timestamp, record_value binary"
    ),
    MESSAGES: (
        "event_id string, channel_id string, channel_name string, stream_id string, "
        "user_id string, username string, text_message string, event_time timestamp, "
        "ingested_at timestamp"
    ),
    SESSIONS: (
        "stream_id string, channel_id string, channel_name string, started_at timestamp, "
        "ended_at timestamp"
    ),
    MINUTE_RATES: _RATE_SCHEMA,
    FIVE_SECOND_RATES: _RATE_SCHEMA,
    IMPORTED_MESSAGES: (
        "import_id bigint, channel_id string, user_id string, text_message string, "
        "event_time timestamp"
    ),
    CHATTER_LABELS: "label_id bigint, user_id string, is_bot boolean, labelled_at timestamp",
}
