WITH entries AS (
    SELECT *,
           row_number() OVER (PARTITION BY event_key, sequence_number ORDER BY arrived_at DESC, msg_id DESC) = 1 AS wins
    FROM sequenced_events
    WHERE event_key IS NOT NULL AND sequence_number IS NOT NULL AND payload IS NOT NULL
)
SELECT event_key,
       string_agg(payload, '' ORDER BY arrived_at DESC, msg_id DESC) AS joined_text,
       list(payload ORDER BY arrived_at, msg_id) AS payload_list,
       count(*) FILTER (wins) AS map_size,
       list(payload ORDER BY sequence_number) FILTER (wins) AS map_values
FROM entries
GROUP BY event_key
