WITH amounts AS (
    SELECT arrived_at, amount FROM order_events WHERE behave = 'order' AND amount IS NOT NULL
)
SELECT 'sum' AS series_name, time_bucket(INTERVAL 2 SECOND, arrived_at) AS window_start,
       window_start + INTERVAL 2 SECOND AS window_end, CAST(sum(amount) AS BIGINT) AS amount
FROM amounts
GROUP BY 2
UNION ALL
SELECT 'max', time_bucket(INTERVAL 10 SECOND, arrived_at) AS window_start, window_start + INTERVAL 10 SECOND,
       max(amount)
FROM amounts
GROUP BY 2
