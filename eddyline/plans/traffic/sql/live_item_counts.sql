SELECT item_id, count(*) AS event_count
FROM user_behavior
WHERE item_id IS NOT NULL
GROUP BY item_id
