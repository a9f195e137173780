WITH rated AS (
    SELECT user_id, product_id, count(*) OVER (PARTITION BY product_id) AS raters
    FROM (SELECT DISTINCT user_id, product_id FROM {{complete_ratings}})
), pairs AS (
    SELECT own.product_id, other.product_id AS neighbor_id, count(*) AS common_users,
           count(*) / sqrt(max(own.raters * other.raters)) AS similarity
    FROM rated AS own
    JOIN rated AS other ON own.user_id = other.user_id AND own.product_id != other.product_id
    GROUP BY ALL
)
SELECT *,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY round(similarity, 9) DESC, neighbor_id) AS INTEGER)
           AS place
FROM pairs
