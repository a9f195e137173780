SELECT placed.msg_id AS order_msg_id, paid.msg_id AS pay_msg_id, order_id,
       placed.rowtime AS ordered_at, paid.rowtime AS paid_at
FROM order_events AS placed
JOIN order_events AS paid USING (order_id)
WHERE placed.behave = 'order' AND paid.behave = 'pay'
  AND paid.rowtime BETWEEN placed.rowtime AND placed.rowtime + INTERVAL 10 SECOND
