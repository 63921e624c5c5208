WITH tracked AS (
    SELECT channel_id, count(DISTINCT collector_id) AS n FROM shared_directory GROUP BY ALL
), polled AS (
    SELECT channel_id, count(*) AS n FROM shared_observations GROUP BY ALL
), heard AS (
    SELECT channel_id, count(DISTINCT event_id) AS n FROM shared_chat GROUP BY ALL
)
SELECT channel_id, coalesce(tracked.n, 0) AS collectors, coalesce(polled.n, 0) AS polls,
    coalesce(heard.n, 0) AS messages,
    CASE WHEN tracked.n IS NULL THEN 'untracked' WHEN polled.n IS NULL THEN 'unpolled' END AS gap
FROM tracked FULL JOIN polled USING (channel_id) FULL JOIN heard USING (channel_id)
