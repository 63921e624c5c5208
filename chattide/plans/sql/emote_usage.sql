SELECT channel_id, fragment ->> '$.emote.id' AS emote_id, min(fragment ->> 'text') AS emote_text,
    count(*) AS uses, count(DISTINCT event_id) AS messages, count(DISTINCT user_id) AS chatters,
    count(*) / sum(count(*)) OVER (PARTITION BY channel_id) AS share
FROM (SELECT *, unnest(fragments) AS fragment FROM shared_first_chat)
WHERE emote_id IS NOT NULL GROUP BY channel_id, emote_id
