WITH counts AS (
    SELECT date_trunc('hour', ts) AS window_start, parent_code, item_id, count(*) AS buy_cnt
    FROM {{buys_with_parent}}
    WHERE item_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, parent_code,
       CAST(row_number() OVER (PARTITION BY window_start, parent_code ORDER BY buy_cnt DESC, item_id) - 1 AS INTEGER)
           AS place,
       item_id, buy_cnt
FROM counts
QUALIFY place < 10
