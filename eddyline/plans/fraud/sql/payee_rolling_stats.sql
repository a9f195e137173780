WITH counted AS MATERIALIZED {{counted_payments}}, figures AS (
    SELECT own.transaction_id, payee_id, count(*) AS window_count, sum(seen.payment_amount) AS amount_sum,
           min(seen.payment_amount) AS amount_min, max(seen.payment_amount) AS amount_max
    FROM counted AS own
    JOIN counted AS seen USING (payee_id)
    WHERE seen.turn <= own.turn AND CAST(own.event_time AS HUGEINT) - seen.event_time BETWEEN 0 AND 86400000
    GROUP BY ALL
), rounded AS (
    SELECT *,
           sign(amount_sum) * ((CAST(abs(amount_sum) * 200 AS HUGEINT) + window_count) // (2 * window_count)) AS cents
    FROM figures
)
SELECT transaction_id, payee_id, window_count, amount_sum,
       CAST(CAST(cents AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(18, 2)) AS amount_avg, amount_min, amount_max
FROM rounded
