SELECT placed.msg_id AS order_msg_id, paid.msg_id AS pay_msg_id, user_id,
       paid.order_id AS paid_order_id, paid.arrived_at AS paid_at
FROM order_events AS placed
JOIN order_events AS paid USING (user_id)
WHERE placed.behave = 'order' AND paid.behave = 'pay'
  AND (paid.arrived_at, paid.msg_id) > (placed.arrived_at, placed.msg_id)
  AND paid.arrived_at < placed.arrived_at + INTERVAL 3 SECOND
