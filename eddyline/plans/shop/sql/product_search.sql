SELECT term, product_id, product_name, image_url
FROM (SELECT *, unnest(['lamp', 'PRO', 'Théière', '台灯']) AS term FROM products)
WHERE contains(lower(product_name), lower(term))
