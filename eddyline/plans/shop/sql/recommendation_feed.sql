WITH lists AS (
    SELECT list_name, 0 AS owner_id, place, product_id, metric FROM {{product_statistics}} WHERE list_name != 'monthly'
    UNION ALL
    SELECT 'similar', product_id, place, neighbor_id, similarity FROM {{item_similarity}}
    UNION ALL
    SELECT 'personal', user_id, place, product_id, priority FROM {{online_recommend}}
    UNION ALL
    SELECT 'trending', 0, place + 1, product_id, rating_count
    FROM {{trending_products}}
    WHERE window_end <= (SELECT to_timestamp(max(rated_at)) FROM {{complete_ratings}})
    QUALIFY window_end = max(window_end) OVER ()
), details AS (
    SELECT product_id, product_name, image_url
    FROM products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST, image_url NULLS LAST) = 1
)
SELECT list_name, owner_id, place, product_id, metric, product_name, image_url
FROM lists
LEFT JOIN details USING (product_id)
WHERE place <= 10
