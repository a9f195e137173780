SELECT msg_id, max(strftime(time_bucket(INTERVAL 10 MINUTE, ts), '%H:%M')) OVER so_far AS time_str,
       count(DISTINCT user_id) OVER so_far AS uv
FROM user_behavior
WHERE ts IS NOT NULL
WINDOW so_far AS (ORDER BY arrived_at, msg_id)
