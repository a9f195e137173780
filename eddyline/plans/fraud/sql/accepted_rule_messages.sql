WITH messages AS (
    SELECT msg_id, arrived_at, body, TRY_CAST(body AS JSON) AS doc, split(translate(body, '()', ''), ',') AS part
    FROM control_messages
    WHERE topic = 'rules'
), texts AS (
    SELECT msg_id, arrived_at, doc ->> 'ruleId' AS id, doc ->> 'ruleState' AS rule_state,
           if(json_type(doc, 'groupingKeyNames') = 'ARRAY', doc ->> '$.groupingKeyNames[*]', NULL) AS grouping_names,
           doc ->> 'aggregateFieldName' AS aggregate_field, doc ->> 'aggregatorFunctionType' AS aggregator,
           doc ->> 'limitOperatorType' AS limit_operator, doc ->> 'limit' AS bound, doc ->> 'windowMinutes' AS span,
           doc ->> 'controlType' AS control_type
    FROM messages
    WHERE body LIKE '{%'
    UNION ALL
    SELECT msg_id, arrived_at, part[1], upper(part[2]), if(part[3] = '', [], split(part[3], '&')), part[4],
           upper(part[5]),
           CASE part[6] WHEN '=' THEN 'EQUAL' WHEN '!=' THEN 'NOT_EQUAL' WHEN '>' THEN 'GREATER'
                        WHEN '>=' THEN 'GREATER_EQUAL' WHEN '<' THEN 'LESS' WHEN '<=' THEN 'LESS_EQUAL' END,
           part[7], part[8], NULL
    FROM messages
    WHERE body NOT LIKE '{%' AND len(part) = 8
), typed AS (
    SELECT * EXCLUDE (id, bound, span),
           TRY_CAST(regexp_extract(id, '^-?[0-9]+$') AS BIGINT) AS rule_id,
           TRY_CAST(regexp_extract(bound, '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(18, 2)) AS rule_limit,
           TRY_CAST(regexp_extract(span, '^[0-9]+$') AS BIGINT) AS window_minutes
    FROM texts
)
SELECT * EXCLUDE (control_type)
FROM typed
WHERE rule_state IN ('ACTIVE', 'PAUSE') AND rule_id IS NOT NULL AND rule_limit IS NOT NULL AND window_minutes > 0
  AND grouping_names = [name FOR name IN grouping_names IF name IN ('payeeId', 'beneficiaryId', 'paymentType')]
  AND aggregate_field IN ('paymentAmount', 'COUNT', 'COUNT_WITH_RESET')
  AND aggregator IN ('SUM', 'AVG', 'MIN', 'MAX')
  AND limit_operator IN ('EQUAL', 'NOT_EQUAL', 'GREATER', 'GREATER_EQUAL', 'LESS', 'LESS_EQUAL')
UNION ALL BY NAME
SELECT msg_id, arrived_at, rule_id, rule_state
FROM typed
WHERE rule_state = 'DELETE' AND rule_id IS NOT NULL
UNION ALL BY NAME
SELECT msg_id, arrived_at, rule_state, control_type
FROM typed
WHERE rule_state = 'CONTROL' AND control_type IN ('EXPORT_RULES_CURRENT', 'CLEAR_STATE_ALL', 'DELETE_RULES_ALL')
