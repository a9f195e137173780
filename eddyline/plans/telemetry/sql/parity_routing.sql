SELECT msg_id, sequence_number,
       if(sequence_number & 1 = 0, 'even', 'odd') AS route,
       CAST(sequence_number & 1 AS INTEGER) AS output_number
FROM sequenced_events
WHERE sequence_number IS NOT NULL
