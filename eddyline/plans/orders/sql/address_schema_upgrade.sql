SELECT msg_id,
       TRY_CAST(regexp_extract(doc ->> 'num', '^-?[0-9]+$') AS BIGINT) AS num,
       doc ->> 'street' AS street, doc ->> 'city' AS city, doc ->> 'state' AS state_code, doc ->> 'zip' AS zip,
       if(json_exists(doc, 'appno'), doc ->> 'appno', '123') AS appno
FROM (SELECT msg_id, TRY_CAST(line AS JSON) AS doc FROM raw_lines WHERE feed = 'addresses')
WHERE num IS NOT NULL
  AND json_type(doc, ['street', 'city', 'state', 'zip']) IS NOT DISTINCT FROM repeat(['VARCHAR'], 4)
  AND coalesce(json_type(doc, 'appno'), 'NULL') IN ('VARCHAR', 'NULL')
