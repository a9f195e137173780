WITH requests AS (
    SELECT category_id, ts,
           to_minutes(CASE behavior WHEN 'buy' THEN 60 WHEN 'cart' THEN 10 WHEN 'fav' THEN 1 ELSE 15 END) AS size,
           to_minutes(CASE behavior WHEN 'buy' THEN 30 ELSE 5 END) AS slide,
           unnest(range(4)) AS back
    FROM user_behavior
    WHERE category_id IS NOT NULL AND ts IS NOT NULL
), windows AS (
    SELECT category_id, ts, time_bucket(slide, ts) - slide * back AS window_start, window_start + size AS window_end
    FROM requests
)
SELECT category_id, window_start, window_end, count(*) AS event_count
FROM windows
WHERE ts < window_end
GROUP BY ALL
