WITH updates AS (
    SELECT product_id, arrived_at, max(msg_id) AS rating_msg_id, arg_max(score, msg_id) AS latest_score
    FROM ratings
    WHERE product_id IS NOT NULL AND score IS NOT NULL
    GROUP BY ALL
)
SELECT msg_id, item_id, rating_msg_id, latest_score
FROM user_behavior
ASOF LEFT JOIN updates ON item_id = product_id AND user_behavior.arrived_at >= updates.arrived_at
