WITH RECURSIVE replies AS (
    SELECT m.event_id, m.channel_id, p.event_id AS parent_event_id
    FROM shared_first_chat m JOIN shared_first_chat p
        ON p.channel_id = m.channel_id AND p.user_id = m.mentions[1]
        AND epoch_us(m.event_time) - epoch_us(p.event_time) BETWEEN 1 AND 300000000
    QUALIFY row_number() OVER (
        PARTITION BY m.event_id ORDER BY p.event_time DESC, p.event_id DESC) = 1
), climbed AS (
    SELECT *, parent_event_id AS root_event_id, 1 AS depth
    FROM replies WHERE parent_event_id NOT IN (SELECT event_id FROM replies)
    UNION ALL
    SELECT r.*, c.root_event_id, c.depth + 1
    FROM replies r JOIN climbed c ON r.parent_event_id = c.event_id
)
SELECT *, 1 + count(*) OVER (PARTITION BY root_event_id) AS thread_size FROM climbed
