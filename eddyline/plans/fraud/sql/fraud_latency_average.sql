SELECT time_bucket(INTERVAL 10 SECOND, arrived_at) AS window_start, count(*) AS samples,
       avg(epoch_ms(arrived_at) - CAST(ingestion_time AS HUGEINT)) AS mean_latency_ms
FROM {{payments_with_rules}}
WHERE ingestion_time IS NOT NULL
GROUP BY 1
