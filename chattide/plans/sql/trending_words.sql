WITH counts AS (
    SELECT event_date, word, count(DISTINCT event_id) AS messages
    FROM (
        SELECT event_id, timezone('UTC', event_time)::DATE AS event_date,
            unnest(regexp_extract_all(lower(text_message), '[\p{L}\p{M}\p{N}]+')) AS word
        FROM chat_messages
    ) GROUP BY ALL
), compared AS (
    SELECT a.*, coalesce(b.messages, 0) AS previous_messages,
        (a.messages + 1) / (previous_messages + 1) AS lift
    FROM counts a LEFT JOIN counts b ON a.word = b.word AND a.event_date = b.event_date + 1
    WHERE a.messages >= 5
        AND a.event_date > (SELECT timezone('UTC', min(event_time))::DATE FROM chat_messages)
)
SELECT event_date,
    row_number() OVER (PARTITION BY event_date ORDER BY lift DESC, word)::INT AS place,
    word, messages, previous_messages, lift
FROM compared QUALIFY place <= 20
