WITH judged(table_name, time, goes) AS (
    SELECT 'chat_messages', event_time, user_id = '58204417' FROM chat_messages
    UNION ALL SELECT 'imported_messages', event_time, user_id = '58204417' FROM imported_messages
    UNION ALL SELECT 'chatter_labels', labelled_at, user_id = '58204417' FROM chatter_labels
    UNION ALL SELECT 'chat_topic', appended_at, if(reason IS DISTINCT FROM 'not_json',
        user_id = '58204417', regexp_matches(hex(record_value), '^(..)*' || hex('"58204417"')))
    FROM shared_records
    UNION ALL SELECT 'chat_frames', received_at, if(object IS NOT NULL,
        (object ->> '$.payload.event.chatter_user_id') = '58204417', contains(frame, '"58204417"'))
    FROM shared_frames
)
SELECT table_name, timezone('UTC', time)::DATE AS row_date, count(*) FILTER (goes) AS erased,
    count(*) FILTER (goes IS NOT TRUE) AS kept
FROM judged GROUP BY ALL
