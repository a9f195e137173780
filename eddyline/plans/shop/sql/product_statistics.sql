WITH stored AS {{rating_store_upsert}}, metrics AS (
    SELECT 'hot' AS list_name, 'all' AS list_period, product_id, CAST(count(*) AS DOUBLE) AS metric
    FROM stored GROUP BY ALL
    UNION ALL
    SELECT 'good', 'all', product_id, CAST(sum(score * 10) AS BIGINT) / (count(*) * 10) FROM stored GROUP BY ALL
    UNION ALL
    SELECT 'monthly', strftime(to_timestamp(rated_at), '%Y%m'), product_id, count(*) FROM stored GROUP BY ALL
)
SELECT *, CAST(row_number() OVER by_metric AS INTEGER) AS place
FROM metrics
WINDOW by_metric AS (PARTITION BY list_name, list_period ORDER BY metric DESC, product_id)
QUALIFY place <= 100 OR list_name = 'monthly'
