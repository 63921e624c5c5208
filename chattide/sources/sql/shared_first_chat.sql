-- Each chat message as its first frame had it, with the users that it mentions.
SELECT *,
    [f ->> '$.mention.user_id' FOR f IN fragments IF (f ->> '$.mention.user_id') IS NOT NULL]
        AS mentions
FROM shared_chat
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, frame_id) = 1
