SELECT msg_id, rule_id, rule_state, rule_limit, window_minutes, valid_from, valid_to
FROM {{stored_rules}}
