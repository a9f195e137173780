WITH views AS (
    SELECT user_id, time_bucket(INTERVAL 10 MINUTE, ts) - to_minutes(10 * unnest(range(144))) AS window_start
    FROM user_behavior
    WHERE ts IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM views
GROUP BY window_start
