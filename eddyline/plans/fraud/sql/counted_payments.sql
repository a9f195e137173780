SELECT *, row_number() OVER (ORDER BY arrived_at, msg_id) AS turn
FROM payments
WHERE COLUMNS(* EXCLUDE (ingestion_time)) IS NOT NULL AND payment_type IN ('CSH', 'CRD')
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, msg_id) = 1
