WITH gaps AS (
    SELECT user_id, rowtime, amount, rowtime - lag(rowtime) OVER (PARTITION BY user_id ORDER BY rowtime) AS gap
    FROM order_events
    WHERE behave = 'order' AND user_id IS NOT NULL AND rowtime IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 12 HOUR) OVER (PARTITION BY user_id ORDER BY rowtime) AS visit
    FROM gaps
)
SELECT user_id, min(rowtime) AS session_start,
       max(rowtime) + INTERVAL 12 HOUR - INTERVAL 1 MILLISECOND AS session_rowtime,
       CAST(sum(amount) AS BIGINT) AS total_amount
FROM numbered
GROUP BY user_id, visit
