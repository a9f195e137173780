SELECT user_id, page, oldest_first[page * 20 + 1 : page * 20 + 20] AS entries
FROM (SELECT user_id, oldest_first, unnest(range((entries + 19) // 20)) AS page FROM {{rating_history_lists}})
