SELECT event_key, to_timestamp(0) + to_milliseconds(opens) AS window_start,
       count(*) AS event_count, sum(coalesce(length(payload), 0)) AS payload_length
FROM (SELECT *, (epoch_ms(arrived_at) // 500 - unnest(range(5))) * 500 AS opens FROM sequenced_events)
WHERE event_key IS NOT NULL
GROUP BY ALL
