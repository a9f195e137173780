WITH fields AS (
    SELECT msg_id,
           TRY_CAST(split_part(line, ',', 1) AS BIGINT) AS transaction_id,
           epoch_ms(try_strptime(split_part(line, ',', 2), '%Y-%m-%d %H:%M:%S')) AS event_time,
           TRY_CAST(split_part(line, ',', 3) AS BIGINT) AS payee_id,
           TRY_CAST(split_part(line, ',', 4) AS BIGINT) AS beneficiary_id,
           split_part(line, ',', 5) AS payment_type,
           TRY_CAST(split_part(line, ',', 6) AS DECIMAL(18, 2)) AS payment_amount,
           TRY_CAST(split_part(line, ',', 7) AS BIGINT) AS ingestion_time
    FROM raw_lines
    WHERE feed = 'transaction_csv'
      AND regexp_full_match(line, '-?\d+,\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,-?\d+,-?\d+,(CSH|CRD),-?\d+(\.\d+)?,-?\d+')
)
SELECT msg_id, transaction_id IS NOT NULL AS accepted, complete.* EXCLUDE (msg_id)
FROM raw_lines
LEFT JOIN (SELECT * FROM fields WHERE COLUMNS(*) IS NOT NULL) AS complete USING (msg_id)
WHERE feed = 'transaction_csv'
