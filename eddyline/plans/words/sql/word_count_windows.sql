SELECT word,
       row_number() OVER by_arrival AS event_number,
       CAST(sum(frequency) OVER (by_arrival ROWS 9 PRECEDING) AS BIGINT) AS frequency_sum
FROM {{decoded_word_events}}
WINDOW by_arrival AS (PARTITION BY word ORDER BY arrived_at, msg_id)
QUALIFY event_number % 5 = 0
