WITH windows AS (
    SELECT event_key, window_start,
           count(*) FILTER (watermark_time < closes_at) AS on_time,
           count(*) FILTER (watermark_time >= closes_at) AS allowed
    FROM {{events_with_watermark}}
    WHERE watermark_time < closes_at + INTERVAL 2 SECOND
    GROUP BY ALL
)
SELECT event_key, window_start, firing, on_time + firing AS event_count
FROM (SELECT *, unnest(range(allowed + 1)) AS firing FROM windows)
WHERE on_time + firing > 0
