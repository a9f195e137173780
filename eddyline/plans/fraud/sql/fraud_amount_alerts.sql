WITH counted AS MATERIALIZED {{counted_payments}}
SELECT 1 AS rule_id, own.transaction_id, payee_id, beneficiary_id, sum(seen.payment_amount) AS window_sum
FROM counted AS own
JOIN counted AS seen USING (payee_id, beneficiary_id)
WHERE seen.turn <= own.turn AND CAST(own.event_time AS HUGEINT) - seen.event_time BETWEEN 0 AND 2592000000
GROUP BY ALL
HAVING window_sum > 20000000
UNION ALL
SELECT 3, own.transaction_id, own.payee_id, beneficiary_id, sum(seen.payment_amount) AS window_sum
FROM counted AS own
JOIN counted AS seen USING (beneficiary_id)
WHERE seen.turn <= own.turn AND CAST(own.event_time AS HUGEINT) - seen.event_time BETWEEN 0 AND 86400000
GROUP BY ALL
HAVING window_sum >= 10000000
