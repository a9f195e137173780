SELECT word, CAST(sum(frequency) AS BIGINT) AS total
FROM {{decoded_word_events}}
GROUP BY word
HAVING sum(frequency) = 2
