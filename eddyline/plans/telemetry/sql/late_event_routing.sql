SELECT msg_id, event_key, event_time, window_end, watermark_time
FROM {{events_with_watermark}}
WHERE watermark_time >= closes_at
