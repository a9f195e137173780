WITH members AS (
    SELECT msg_id,
           TRY_CAST(regexp_extract(doc ->> 'transactionId', '^-?[0-9]+$') AS BIGINT) AS transaction_id,
           TRY_CAST(regexp_extract(doc ->> 'eventTime', '^-?[0-9]+$') AS BIGINT) AS event_time,
           TRY_CAST(regexp_extract(doc ->> 'payeeId', '^-?[0-9]+$') AS BIGINT) AS payee_id,
           TRY_CAST(regexp_extract(doc ->> 'beneficiaryId', '^-?[0-9]+$') AS BIGINT) AS beneficiary_id,
           TRY_CAST(regexp_extract(doc ->> 'paymentAmount', '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(18, 2))
               AS payment_amount,
           nullif(regexp_extract(doc ->> 'paymentType', '^(CSH|CRD)$'), '') AS payment_type
    FROM (SELECT msg_id, TRY_CAST(line AS JSON) AS doc FROM raw_lines WHERE feed = 'transactions')
)
SELECT msg_id, transaction_id IS NOT NULL AS accepted, complete.* EXCLUDE (msg_id), arrived_at AS ingested_at
FROM raw_lines
LEFT JOIN (SELECT * FROM members WHERE COLUMNS(*) IS NOT NULL) AS complete USING (msg_id)
WHERE feed = 'transactions'
