SELECT msg_id, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY arrived_at, msg_id) AS user_count,
       row_number() OVER (ORDER BY arrived_at, msg_id) AS stream_count
FROM user_behavior
