SELECT msg_id, rule_state IS NOT NULL AS accepted, rule_id, rule_state, grouping_names, aggregate_field, aggregator,
       limit_operator, rule_limit, window_minutes, control_type
FROM control_messages
LEFT JOIN {{accepted_rule_messages}} USING (msg_id)
WHERE topic = 'rules'
