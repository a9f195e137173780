SELECT *, max(ts) OVER (ORDER BY arrived_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
FROM user_behavior
WHERE ts IS NOT NULL
