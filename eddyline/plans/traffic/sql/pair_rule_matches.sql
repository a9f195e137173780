WITH rules AS (
    SELECT doc ->> 'name' AS rule_name, doc ->> 'first' AS opens_on, doc ->> 'second' AS closes_on,
           arrived_at AS valid_from,
           lead(arrived_at, 1, 'infinity') OVER (PARTITION BY rule_name ORDER BY arrived_at, msg_id) AS valid_to
    FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM control_messages WHERE topic = 'pair_rules')
    WHERE json_type(doc, ['name', 'first', 'second']) IS NOT DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR']
), steps AS (
    SELECT rule_name, user_id, msg_id, behavior = opens_on AS waits, behavior = closes_on AS closes,
           row_number() OVER (ORDER BY arrived_at, msg_id) AS turn
    FROM user_behavior
    JOIN rules ON arrived_at >= valid_from AND arrived_at < valid_to
    WHERE user_id IS NOT NULL
)
SELECT waiting.rule_name, waiting.msg_id AS first_msg_id, closing.msg_id AS second_msg_id, waiting.user_id
FROM (SELECT * FROM steps WHERE waits) AS waiting
ASOF JOIN (SELECT * FROM steps WHERE closes) AS closing
    ON waiting.rule_name = closing.rule_name AND waiting.user_id = closing.user_id AND waiting.turn < closing.turn
