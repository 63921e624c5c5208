-- Every topic record with its event fields, and the reason why it is unusable, if it is.
WITH texts AS (
    SELECT *, try(decode(record_value)) AS raw FROM chat_topic
), objects AS (
    SELECT *, CASE WHEN json_valid(raw) THEN if(json_type(raw) = 'OBJECT', raw, NULL) END AS object
    FROM texts
), fields AS (
    SELECT topic_partition, record_offset, appended_at, record_value, object,
        (appended_at, topic_partition, record_offset) AS arrival,
        object ->> 'event_id' AS event_id, object ->> 'channel_id' AS channel_id,
        object ->> 'channel_name' AS channel_name, object ->> 'stream_id' AS stream_id,
        object ->> 'user_id' AS user_id, object ->> 'username' AS username,
        object ->> 'text' AS text, object ->> 'timestamp' AS "timestamp"
    FROM objects
)
SELECT * EXCLUDE (object),
    CASE WHEN regexp_full_match("timestamp",
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?')
    THEN try_cast(
        regexp_replace("timestamp", '(\.\d{6})\d+', '\1')
            || if(regexp_matches("timestamp", 'T.*[Z+-]'), '', ' Asia/Singapore')
        AS TIMESTAMPTZ)
    END AS event_time,
    CASE
        WHEN object IS NULL THEN 'not_json'
        WHEN event_id IS NULL THEN 'no_event_id'
        WHEN channel_id IS NULL THEN 'no_channel_id'
        WHEN event_time IS NULL THEN 'bad_timestamp'
    END AS reason
FROM fields
