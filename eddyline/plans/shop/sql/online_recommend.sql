WITH history AS {{complete_ratings}}, neighbours AS MATERIALIZED {{item_similarity}}, candidates AS (
    SELECT user_id, neighbor_id AS candidate
    FROM (
        SELECT user_id, last(product_id ORDER BY arrived_at, msg_id) AS product_id FROM history GROUP BY user_id
    ) AS latest
    JOIN neighbours USING (product_id)
    WHERE NOT EXISTS (SELECT 1 FROM history WHERE user_id = latest.user_id AND product_id = neighbor_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY place) <= 10
), scored AS (
    SELECT user_id, candidate AS product_id,
           avg(score * coalesce(similarity, 0)) + ln(1 + count_if(score > 3)) - ln(1 + count_if(score <= 3)) AS priority
    FROM candidates
    JOIN history USING (user_id)
    LEFT JOIN neighbours ON neighbours.product_id = candidate AND neighbor_id = history.product_id
    GROUP BY user_id, candidate
)
SELECT *,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(priority, 9) DESC, product_id) AS INTEGER) AS place
FROM scored
