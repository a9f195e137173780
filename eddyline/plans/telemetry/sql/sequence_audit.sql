SELECT msg_id, event_key,
       lag(sequence_number, 1, 0) OVER (PARTITION BY event_key ORDER BY arrived_at, msg_id) AS previous_number,
       sequence_number,
       sequence_number > previous_number AS breaks_at_least_once
FROM sequenced_events
WHERE event_key IS NOT NULL AND sequence_number IS NOT NULL
QUALIFY sequence_number != CAST(previous_number AS HUGEINT) + 1
