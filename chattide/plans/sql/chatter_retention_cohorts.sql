WITH dated AS (
    SELECT channel_id, user_id, timezone('UTC', event_time)::DATE AS written_on,
        min(written_on) OVER (PARTITION BY channel_id, user_id) AS cohort_date
    FROM chat_messages WHERE user_id IS NOT NULL
), sizes AS (
    SELECT channel_id, cohort_date, count(DISTINCT user_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT channel_id, cohort_date, (written_on - cohort_date)::INT AS day_offset, cohort_size,
    count(DISTINCT user_id) AS active_chatters, active_chatters / cohort_size AS retention
FROM dated JOIN sizes USING (channel_id, cohort_date)
GROUP BY channel_id, cohort_date, day_offset, cohort_size
