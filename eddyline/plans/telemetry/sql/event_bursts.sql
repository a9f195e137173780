WITH gaps AS (
    SELECT event_key, event_time,
           event_time - lag(event_time) OVER (PARTITION BY event_key ORDER BY event_time) AS gap
    FROM sequenced_events
    WHERE event_key IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 3 MILLISECOND) OVER (PARTITION BY event_key ORDER BY event_time) AS burst
    FROM gaps
)
SELECT event_key, min(event_time) AS session_start, max(event_time) + INTERVAL 3 MILLISECOND AS session_end,
       count(*) AS event_count
FROM numbered
GROUP BY event_key, burst
