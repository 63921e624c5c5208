-- The channel id per collector and login.
SELECT collector_id, entry ->> 'login' AS login, arg_max(entry ->> 'id', place) AS channel_id
FROM (SELECT *, unnest(items) AS entry, generate_subscripts(items, 1) AS place FROM shared_lookups)
WHERE (entry ->> 'login') IS NOT NULL AND (entry ->> 'id') IS NOT NULL
GROUP BY ALL
