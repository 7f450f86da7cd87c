WITH confirmed AS (
    SELECT coalesce(order_id, '') AS id, min(ts) AS confirmed_at
    FROM (SELECT order_id, ts FROM history_orders UNION ALL SELECT order_id, ts FROM topic_orders)
    GROUP BY 1
),
booked AS (
    SELECT coalesce(order_id, '') AS id, count(*) AS n, sum(amount_cents)::BIGINT AS value_cents
    FROM (SELECT DISTINCT * FROM order_values)
    GROUP BY 1
)
SELECT
    nullif(id, '') AS order_id, confirmed_at, coalesce(n, 0) AS n_entries, value_cents,
    CASE
        WHEN id = '' THEN 'no_order_id'
        WHEN confirmed_at IS NULL THEN 'unconfirmed'
        WHEN n IS NULL THEN 'unbooked'
        WHEN value_cents IS NULL THEN 'unpriced'
        ELSE 'matched'
    END AS status
FROM confirmed FULL JOIN booked USING (id)
