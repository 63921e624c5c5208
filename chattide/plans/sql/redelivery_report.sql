WITH events AS (
    SELECT channel_id, count(*) AS copies, count(DISTINCT (text, stream_id)) AS variants,
        epoch_us(max(appended_at)) - epoch_us(min(appended_at)) AS gap
    FROM shared_events GROUP BY channel_id, event_id
)
SELECT channel_id, sum(copies)::BIGINT AS records, count(*) AS messages,
    count(*) FILTER (copies > 1) AS redelivered, count(*) FILTER (variants > 1) AS altered,
    max(gap) AS max_gap_micros
FROM events GROUP BY channel_id
