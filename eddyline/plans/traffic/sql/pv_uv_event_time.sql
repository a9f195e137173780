WITH views AS (
    SELECT user_id, watermark, date_trunc('second', ts) + to_seconds(unnest(range(1, 6))) AS window_end
    FROM {{behavior_with_watermark}}
)
SELECT window_end - INTERVAL 5 SECOND AS window_start, window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM views
WHERE watermark IS NULL OR watermark < window_end + INTERVAL 5 MINUTE
GROUP BY window_end
