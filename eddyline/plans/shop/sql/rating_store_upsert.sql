SELECT user_id, product_id, rated_at, score, msg_id AS last_msg_id
FROM {{complete_ratings}}
QUALIFY row_number() OVER (PARTITION BY user_id, product_id, rated_at ORDER BY arrived_at DESC, msg_id DESC) = 1
