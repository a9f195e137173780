SELECT payments.*, rule_id, rule_state, grouping_names
FROM payments
JOIN {{stored_rules}} ON payments.arrived_at >= valid_from AND payments.arrived_at < coalesce(valid_to, 'infinity')
