WITH words AS (
    SELECT arrived_at, unnest(regexp_extract_all(lower(replace(line, 'İ', 'i ')), '[a-z0-9_]+')) AS word
    FROM raw_lines
    WHERE feed = 'text'
)
SELECT time_bucket(INTERVAL 5 SECOND, arrived_at) AS window_start,
       if(length(word) <= 5, word, 'rejected: ' || word) AS entry,
       if(length(word) <= 5, 'counted', 'rejected') AS route,
       count(*) AS occurrences
FROM words
GROUP BY ALL
