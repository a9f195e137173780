SELECT item_id, ts, CAST(if(parent_category_id BETWEEN 1 AND 8, parent_category_id, 0) AS INTEGER) AS parent_code
FROM user_behavior
LEFT JOIN category_dim ON category_id = sub_category_id
WHERE behavior = 'buy'
