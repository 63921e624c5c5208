WITH numbered AS (
    SELECT *, count(*) FILTER (good) OVER collector AS good_so_far,
        lead(polled_at) OVER collector AS next_at
    FROM shared_polls
    WINDOW collector AS (PARTITION BY collector_id ORDER BY polled_at, poll_id)
)
SELECT collector_id, first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id,
    min(polled_at) AS failed_from, count(*) AS failed_polls,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    last(next_at ORDER BY polled_at, poll_id) AS recovered_at
FROM numbered WHERE NOT good GROUP BY collector_id, good_so_far
