SELECT user_id, product_id, count(*) AS interactions
FROM ratings
WHERE user_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
