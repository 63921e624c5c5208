WITH RECURSIVE edges AS (
    SELECT unnest([channel_a, channel_b]) AS source, unnest([channel_b, channel_a]) AS target
    FROM shared_overlaps WHERE shared >= 3 AND 10 * shared >= chatters_a + chatters_b - shared
), reachable AS (
    SELECT DISTINCT channel_id, channel_id AS other FROM chat_messages
    UNION
    SELECT channel_id, target FROM reachable JOIN edges ON other = source
)
SELECT channel_id, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM edges WHERE source = channel_id) AS links
FROM reachable GROUP BY channel_id
