WITH stamped AS (
    SELECT ts, max(ts) OVER (ORDER BY arrived_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM user_behavior WHERE ts IS NOT NULL
)
SELECT delay_seconds, count(*) FILTER (ts <= latest - to_seconds(delay_seconds)) AS late_events,
       late_events / count(*) AS late_share
FROM (SELECT *, unnest([0, 1, 5, 30, 60, 300, 3600]) AS delay_seconds FROM stamped)
GROUP BY delay_seconds
