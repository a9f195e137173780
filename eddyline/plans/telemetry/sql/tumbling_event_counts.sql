SELECT event_key,
       time_bucket(INTERVAL 10 SECOND, event_time) AS window_start,
       window_start + INTERVAL 10 SECOND AS window_end,
       window_start + INTERVAL 9999 MILLISECOND AS rowtime,
       count(*) AS event_count
FROM sequenced_events
WHERE event_time > to_timestamp(1)
GROUP BY 1, 2
