SELECT msg_id, event_key, event_time,
       count(*) OVER (PARTITION BY event_key ORDER BY event_time RANGE INTERVAL 10 SECOND PRECEDING) AS trailing_count
FROM sequenced_events
WHERE event_key IS NOT NULL AND event_time IS NOT NULL
