WITH lines AS (
    SELECT msg_id, arrived_at,
           TRY_CAST(split_part(line, ',', 1) AS BIGINT) AS user_id,
           TRY_CAST(split_part(line, ',', 2) AS BIGINT) AS product_id,
           TRY_CAST(split_part(line, ',', 3) AS DOUBLE) AS score,
           TRY_CAST(split_part(line, ',', 4) AS BIGINT) AS rated_at
    FROM raw_lines
    WHERE feed = 'rating_csv' AND regexp_full_match(line, '-?\d+,-?\d+,-?\d+(\.\d+)?,-?\d+')
)
SELECT user_id, product_id, rated_at, score, count(*) OVER (PARTITION BY user_id, product_id) AS interactions
FROM lines
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, product_id, rated_at ORDER BY arrived_at DESC, msg_id DESC) = 1
