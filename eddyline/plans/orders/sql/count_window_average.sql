SELECT msg_id, user_id, CAST(trunc(avg(amount) OVER (by_arrival ROWS 1 PRECEDING)) AS BIGINT) AS average
FROM order_events
WHERE behave = 'order' AND user_id IS NOT NULL AND amount IS NOT NULL
WINDOW by_arrival AS (PARTITION BY user_id ORDER BY arrived_at, msg_id)
QUALIFY row_number() OVER by_arrival % 2 = 0
