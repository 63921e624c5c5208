WITH hours AS (
    SELECT time_bucket(to_hours(1), event_time) AS hour_start, count(*) AS messages,
        list_sort(list(epoch_us(ingested_at) - epoch_us(event_time))) AS lags
    FROM chat_messages GROUP BY ALL
)
SELECT hour_start, messages, lags[(50 * messages + 99) // 100] AS p50_micros,
    lags[(99 * messages + 99) // 100] AS p99_micros, lags[-1] AS max_micros,
    len([x FOR x IN lags IF x > 60000000]) AS over_one_minute
FROM hours
