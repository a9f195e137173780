WITH members AS (
    SELECT product, amount, date_trunc('hour', rowtime) - to_hours(unnest(range(24))) AS window_start
    FROM order_events
    WHERE behave = 'order' AND rowtime IS NOT NULL
)
SELECT product, window_start, window_start + INTERVAL 24 HOUR AS window_end, CAST(sum(amount) AS BIGINT) AS total_amount
FROM members
GROUP BY product, window_start
