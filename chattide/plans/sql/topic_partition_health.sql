WITH records AS (
    SELECT *,
        record_offset - 1 - lag(record_offset) OVER (
            PARTITION BY topic_partition ORDER BY record_offset) AS skipped,
        reason IS NULL AND event_id NOT IN (SELECT event_id FROM chat_messages) AS waiting
    FROM shared_records
)
SELECT topic_partition, count(*) AS records,
    min(record_offset) AS first_offset, max(record_offset) AS last_offset,
    coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gaps,
    count(reason) AS unusable, count(*) FILTER (waiting) AS unstored,
    min(record_offset) FILTER (waiting) AS resume_offset
FROM records GROUP BY topic_partition
