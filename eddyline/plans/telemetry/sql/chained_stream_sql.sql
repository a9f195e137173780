WITH counted AS (
    SELECT event_key, event_time,
           count(*) OVER (PARTITION BY event_key ORDER BY event_time RANGE INTERVAL 10 SECOND PRECEDING) AS cnt
    FROM sequenced_events
    WHERE channel = 'main' AND event_key IS NOT NULL AND event_time IS NOT NULL
), scored AS (
    SELECT event_key, time_bucket(INTERVAL 10 SECOND, event_time) + INTERVAL 9999 MILLISECOND AS rowtime,
           if(floor(avg(cnt)) = 101, 1, 99) AS score
    FROM counted
    WHERE event_time > to_timestamp(1)
    GROUP BY ALL
)
SELECT time_bucket(INTERVAL 20 SECOND, rowtime) AS window_start, CAST(sum(score) AS BIGINT) AS correct
FROM scored
JOIN sequenced_events USING (event_key)
WHERE channel = 'probe' AND event_time BETWEEN rowtime AND rowtime + INTERVAL 10 SECOND
GROUP BY 1
