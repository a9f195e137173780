SELECT command.msg_id AS export_msg_id, stored.rule_id, stored.msg_id AS version_msg_id,
       stored.rule_state, stored.rule_limit, stored.window_minutes
FROM {{accepted_rule_messages}} AS command
JOIN {{stored_rules}} AS stored
    ON (valid_from, stored.msg_id) < (command.arrived_at, command.msg_id)
   AND (valid_to IS NULL OR (command.arrived_at, command.msg_id) < (valid_to, ending_msg_id))
WHERE command.control_type = 'EXPORT_RULES_CURRENT'
