SELECT
    seq, partition_id, record_offset,
    CASE
        WHEN value IS NULL OR octet_length(value) = 0 THEN 'no_payload'
        WHEN NOT readable THEN 'unreadable'
        WHEN coalesce(event_name, '') = '' THEN 'no_event_name'
        WHEN event_name = 'add_to_cart' AND '' IN (coalesce(user_id, ''), coalesce(item_url, ''))
            THEN 'incomplete_add'
        WHEN event_name = 'order_confirmed' AND coalesce(order_id, '') = '' THEN 'no_order_id'
        WHEN length(user_id) > 50 OR length(order_id) > 50 OR length(channel) > 50 THEN 'too_long'
    END AS reason,
    value
FROM topic
WHERE reason IS NOT NULL
