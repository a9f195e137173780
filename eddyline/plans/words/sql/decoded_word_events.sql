SELECT msg_id, arrived_at,
       split_part(line, ',', 1) AS word,
       TRY_CAST(split_part(line, ',', 2) AS BIGINT) AS frequency,
       TRY_CAST(split_part(line, ',', 3) AS BIGINT) AS event_ms
FROM raw_lines
WHERE feed = 'word_events'
  AND regexp_full_match(line, '[^,]+,-?[0-9]+,-?[0-9]+')
  AND frequency IS NOT NULL AND event_ms IS NOT NULL
