SELECT event_key, window_start, window_end,
       count(*) AS event_count, min(event_time) AS first_time, max(event_time) AS last_time
FROM {{events_with_watermark}}
WHERE watermark_time < closes_at
GROUP BY ALL
