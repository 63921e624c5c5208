-- What each successful poll shows of each channel; stream_id is null if it was offline.
WITH entries AS (
    SELECT poll_id, polled_at, unnest(items) AS entry, generate_subscripts(items, 1) AS place
    FROM (SELECT *, json_extract(if(good, body, NULL), '$.data[*]') AS items FROM shared_polls)
), live AS (
    SELECT poll_id, polled_at, entry ->> 'user_id' AS channel_id, entry ->> 'id' AS stream_id,
        entry ->> 'user_name' AS channel_name, entry ->> 'started_at' AS start_text,
        CASE WHEN json_type(entry, '$.viewer_count') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN (entry ->> 'viewer_count')::DOUBLE END AS viewer_count
    FROM entries
    WHERE channel_id IS NOT NULL AND stream_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY poll_id, channel_id ORDER BY place DESC) = 1
), requested AS (
    SELECT DISTINCT poll_id, polled_at, unnest(channel_ids) AS channel_id
    FROM shared_polls WHERE good
)
SELECT poll_id, channel_id, polled_at, stream_id, channel_name,
    CASE WHEN regexp_full_match(start_text,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?')
    THEN try_cast(
        regexp_replace(start_text, '(\.\d{6})\d+', '\1')
            || if(regexp_matches(start_text, 'T.*[Z+-]'), '', ' Asia/Singapore')
        AS TIMESTAMPTZ)
    END AS started_at,
    viewer_count
FROM live FULL JOIN requested USING (poll_id, polled_at, channel_id)
WHERE channel_id IS NOT NULL
