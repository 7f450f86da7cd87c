SELECT
    order_id, user_id, ts AS ordered_at, marketing_channel,
    count(*) OVER (PARTITION BY order_id) AS n_confirmations
FROM topic_orders
WHERE order_id <> ''
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) = 1
