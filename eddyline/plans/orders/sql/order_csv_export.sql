WITH orders AS (
    SELECT doc,
           if(json_type(doc, '$.transactionId') = 'VARCHAR', doc ->> '$.transactionId', NULL) AS transaction_id,
           try_strptime(doc ->> '$.orderTime', '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC' AS order_time,
           try_strptime(doc ->> '$.promiseTime', '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC' AS promise_time,
           TRY_CAST(doc ->> '$.orderItems.price' AS DECIMAL(18, 2)) AS order_amount,
           TRY_CAST(doc ->> '$.orderItems.itemLinkIds.price' AS DECIMAL(18, 2)) AS link_amount
    FROM (SELECT TRY_CAST(line AS JSON) AS doc FROM raw_lines WHERE feed = 'order_docs')
    WHERE json_type(doc) = 'OBJECT'
)
SELECT transaction_id, order_time, promise_time, order_amount
FROM orders
WHERE ((doc ->> '$.transactionId') IS NULL OR transaction_id IS NOT NULL)
  AND ((doc ->> '$.orderTime') IS NULL OR order_time IS NOT NULL)
  AND ((doc ->> '$.promiseTime') IS NULL OR promise_time IS NOT NULL)
  AND ((doc ->> '$.orderItems') IS NULL
       OR json_type(doc, '$.orderItems.orderItemId') = 'VARCHAR' AND order_amount IS NOT NULL)
  AND ((doc ->> '$.orderItems.itemLinkIds') IS NULL
       OR json_type(doc, '$.orderItems.itemLinkIds.linkId') = 'VARCHAR' AND link_amount IS NOT NULL)
