SELECT order_msg_id, pay_msg_id, user_id, paid_at
FROM {{order_payment_matches}}
QUALIFY row_number() OVER (PARTITION BY order_msg_id ORDER BY paid_at, pay_msg_id) = 1
