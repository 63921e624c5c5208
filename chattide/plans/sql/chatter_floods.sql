WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id, user_id) AS total_messages FROM chat_messages
)
SELECT channel_id, user_id, a.event_time AS peak_start, count(*) AS peak_messages,
    count(DISTINCT b.text_message) AS distinct_texts, total_messages
FROM counted a JOIN chat_messages b USING (channel_id, user_id)
WHERE epoch_us(b.event_time) - epoch_us(a.event_time) BETWEEN 0 AND 29999999
GROUP BY channel_id, user_id, a.event_id, a.event_time, total_messages HAVING count(*) >= 8
QUALIFY row_number() OVER (PARTITION BY channel_id, user_id ORDER BY count(*) DESC, peak_start) = 1
