SELECT event_key, page, payload_list[page * 100 + 1 : page * 100 + 100] AS payloads
FROM (
    SELECT event_key, payload_list, unnest(range((len(payload_list) + 99) // 100)) AS page
    FROM {{keyed_payload_collections}}
)
