WITH views AS (
    SELECT arrived_at, TRY_CAST(line AS JSON) ->> 'userId' AS user_text
    FROM raw_lines
    WHERE feed = 'page_events' AND json_type(TRY_CAST(line AS JSON)) = 'OBJECT'
)
SELECT date_trunc('second', arrived_at) - to_seconds(back) AS window_start,
       window_start + INTERVAL 5 SECOND AS window_end,
       count(*) AS pv,
       count(DISTINCT TRY_CAST(regexp_extract(user_text, '^-?[0-9]+$') AS BIGINT)) AS uv
FROM (SELECT *, unnest(range(5)) AS back FROM views)
GROUP BY 1
