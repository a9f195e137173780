SELECT 'key-' || order_id % 10 AS answer, count(*) AS event_count
FROM order_events
WHERE order_id IS NOT NULL
GROUP BY 1
