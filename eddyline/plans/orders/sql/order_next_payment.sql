SELECT msg_id AS order_msg_id, lead(msg_id) OVER by_arrival AS pay_msg_id, user_id,
       lead(arrived_at) OVER by_arrival AS paid_at
FROM order_events
WHERE user_id IS NOT NULL
WINDOW by_arrival AS (PARTITION BY user_id ORDER BY arrived_at, msg_id)
QUALIFY behave = 'order' AND lead(behave) OVER by_arrival = 'pay' AND paid_at < arrived_at + INTERVAL 3 SECOND
