SELECT msg_id, user_id, order_id, arrived_at + INTERVAL 3 SECOND AS expired_at
FROM order_events
WHERE user_id IS NOT NULL AND behave = 'order' AND msg_id NOT IN (SELECT order_msg_id FROM {{order_payment_matches}})
