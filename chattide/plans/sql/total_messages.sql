SELECT count(*) AS "count" FROM chat_messages
