WITH counted AS MATERIALIZED {{counted_payments}}
SELECT own.transaction_id, payment_type, count(*) AS window_count
FROM counted AS own
JOIN counted AS seen USING (payment_type)
WHERE seen.turn <= own.turn AND seen.event_time BETWEEN CAST(own.event_time AS HUGEINT) - 86400000 AND own.event_time
GROUP BY ALL
HAVING window_count < 300
