SELECT time_bucket(INTERVAL 2 SECOND, arrived_at) AS window_start,
       4 * count(*) AS deliveries,
       CAST(4 * sum(amount) AS BIGINT) AS total_amount
FROM order_events
WHERE amount IS NOT NULL
GROUP BY 1
