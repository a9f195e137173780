SELECT msg_id, word, event_ms,
       CAST(sum(frequency) OVER (PARTITION BY word ORDER BY arrived_at, msg_id) AS BIGINT) AS running_total
FROM {{decoded_word_events}}
