WITH members AS (
    SELECT event_key, sequence_number,
           time_bucket(INTERVAL 250 MILLISECOND, event_time) - to_milliseconds(unnest([0, 250, 500])) AS window_start
    FROM sequenced_events
    WHERE event_key IS NOT NULL AND event_time IS NOT NULL AND sequence_number IS NOT NULL
), steps AS (
    SELECT *, CAST(sequence_number AS HUGEINT) - lag(sequence_number) OVER sorted AS step
    FROM members
    WINDOW sorted AS (PARTITION BY event_key, window_start ORDER BY sequence_number)
), windows AS (
    SELECT event_key, window_start,
           count(*) AS event_count, max(sequence_number) AS max_number, count(*) FILTER (step != 1) AS breaks
    FROM steps
    GROUP BY ALL
)
SELECT *, max_number < max(max_number) OVER (PARTITION BY event_key ORDER BY window_start) AS fell_back
FROM windows
QUALIFY breaks > 0 OR fell_back
