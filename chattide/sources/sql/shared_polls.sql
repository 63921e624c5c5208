-- Each poll once, and whether it succeeded.
SELECT DISTINCT *,
    coalesce(CASE WHEN http_status = 200 AND json_valid(body)
        THEN json_type(body, '$.data') = 'ARRAY' END, false) AS good
FROM live_polls
