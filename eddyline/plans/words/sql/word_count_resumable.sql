WITH lines AS (
    SELECT arrived_at, regexp_replace(line, '[ \t\n\v\f\r]+$', '') AS trimmed, unnest(range(2)) AS back
    FROM raw_lines
    WHERE feed = 'text' AND NOT regexp_full_match(line, '[ \t\n\v\f\r]+')
)
SELECT date_trunc('second', arrived_at) - to_seconds(back) AS window_start, word, count(*) AS occurrences
FROM (SELECT *, unnest(regexp_split_to_array(trimmed, '[ \t\n\v\f\r]')) AS word FROM lines)
GROUP BY ALL
