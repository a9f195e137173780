WITH clocked AS (
    SELECT 'event' AS clock, event_key, event_time AS instant FROM sequenced_events
    UNION ALL
    SELECT 'processing', event_key, arrived_at FROM sequenced_events
)
SELECT clock, event_key, epoch_ms(time_bucket(INTERVAL 10 SECOND, instant)) + 9999 AS window_stamp,
       count(*) AS event_count
FROM clocked
WHERE event_key IS NOT NULL AND instant IS NOT NULL
GROUP BY ALL
