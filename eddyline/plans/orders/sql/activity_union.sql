SELECT if(behave = 'order', 'large_order', 'small_payment') AS origin, msg_id, user_id, product, amount,
       CAST(NULL AS DECIMAL(5, 1)) AS score, rowtime AS happened_at
FROM order_events
WHERE behave = 'order' AND amount > 2 OR behave = 'pay' AND amount < 2
UNION ALL
SELECT 'rating', msg_id, user_id, CAST(product_id AS VARCHAR), NULL, score, to_timestamp(rated_at)
FROM ratings
