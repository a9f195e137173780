SELECT product_id, list(neighbor_id ORDER BY place) AS neighbor_ids, max(similarity) AS best_similarity
FROM {{item_similarity}}
WHERE place <= 10
GROUP BY product_id
