WITH visits AS (
    SELECT CAST(ts AS DATE) AS visit_date,
           strftime(time_bucket(INTERVAL 10 MINUTE, ts), '%H:%M') AS time_str,
           user_id
    FROM user_behavior
    WHERE ts IS NOT NULL
), steps AS (
    SELECT DISTINCT visit_date, time_str, count(DISTINCT user_id) OVER (PARTITION BY visit_date ORDER BY time_str) AS uv
    FROM visits
)
SELECT visit_date, time_str, uv - lag(uv, 1, 0) OVER (PARTITION BY visit_date ORDER BY time_str) AS new_users, uv
FROM steps
