WITH stamped AS (
    SELECT product_id, rated_at, max(rated_at) OVER (ORDER BY arrived_at, msg_id) AS watermark
    FROM {{complete_ratings}}
), counts AS (
    SELECT to_timestamp(ends) AS window_end, product_id, count(*) AS rating_count
    FROM (SELECT *, (floor(rated_at / 60) + unnest(range(1, 61))) * 60 AS ends FROM stamped)
    WHERE watermark < ends
    GROUP BY ALL
)
SELECT window_end,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY rating_count DESC, product_id) - 1 AS INTEGER) AS place,
       product_id, rating_count
FROM counts
QUALIFY place < 10
