WITH entries AS (
    SELECT * FROM products
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY product_name NULLS LAST, image_url NULLS LAST, categories NULLS LAST, tags NULLS LAST
    ) = 1
)
SELECT msg_id, item_id AS product_id, entries.product_id IS NOT NULL AS found, product_name, image_url, categories, tags
FROM user_behavior LEFT JOIN entries ON entries.product_id = item_id
WHERE behavior = 'pv'
