WITH named AS (
    SELECT *, MAP {'payeeId': payee_id::VARCHAR, 'beneficiaryId': beneficiary_id::VARCHAR, 'paymentType': payment_type}
                  AS field
    FROM {{payments_with_rules}}
)
SELECT msg_id, rule_id, rule_state,
       concat('{', array_to_string([name || '=' || coalesce(field[name], 'null') FOR name IN grouping_names], ';'), '}')
           AS rule_key
FROM named
