SELECT topic_partition, record_offset, appended_at, reason, record_value
FROM shared_records WHERE reason IS NOT NULL
