WITH patterns AS (
    SELECT arrived_at, doc ->> 'firstAction' AS first_action, doc ->> 'secondAction' AS second_action
    FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM control_messages WHERE topic = 'patterns')
    WHERE json_type(doc, 'firstAction') = 'VARCHAR' AND json_type(doc, 'secondAction') = 'VARCHAR'
    QUALIFY msg_id = max(msg_id) OVER (PARTITION BY arrived_at)
), steps AS (
    SELECT *, lag(behavior) OVER (PARTITION BY user_id ORDER BY arrived_at, msg_id) AS previous
    FROM user_behavior
    WHERE user_id IS NOT NULL
), met AS MATERIALIZED (
    SELECT * FROM steps ASOF JOIN patterns USING (arrived_at)
)
SELECT msg_id, user_id, first_action, second_action
FROM met
WHERE previous = first_action AND behavior = second_action
