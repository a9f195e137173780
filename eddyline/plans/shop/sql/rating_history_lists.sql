SELECT user_id, count(*) AS entries,
       list(product_id || ':' || score ORDER BY arrived_at, msg_id) AS oldest_first,
       list(product_id || ':' || score ORDER BY arrived_at DESC, msg_id DESC) AS newest_first
FROM ratings
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL
GROUP BY user_id
