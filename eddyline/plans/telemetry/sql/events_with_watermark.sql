SELECT msg_id, arrived_at, event_key, event_time,
       time_bucket(INTERVAL 3 SECOND, event_time) AS window_start,
       window_start + INTERVAL 3 SECOND AS window_end,
       window_end - INTERVAL 1 MILLISECOND AS closes_at,
       coalesce(
           max(event_time) OVER (ORDER BY arrived_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           '-infinity'
       ) AS watermark_time
FROM sequenced_events
WHERE event_key IS NOT NULL AND event_time IS NOT NULL
