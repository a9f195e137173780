WITH events AS (
    SELECT *, time_bucket(INTERVAL 2 SECOND, arrived_at) AS window_start FROM order_events
)
SELECT placed.msg_id AS order_msg_id, paid.msg_id AS pay_msg_id, user_id, window_start,
       placed.amount AS order_amount, paid.amount AS pay_amount
FROM events AS placed
JOIN events AS paid USING (user_id, window_start)
WHERE placed.behave = 'order' AND paid.behave = 'pay'
