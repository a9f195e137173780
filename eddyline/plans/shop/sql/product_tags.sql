SELECT product_id, product_name, replace(tags, '|', ' ') AS tag_text
FROM products
