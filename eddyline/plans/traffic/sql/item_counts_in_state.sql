SELECT item_id, event_count FROM {{live_item_counts}}
