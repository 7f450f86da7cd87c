SELECT
    t.ts::DATE AS event_date,
    count(*) AS n_landed,
    count(u.id) AS n_published,
    count(*) FILTER (n_items >= 2) AS n_alerts,
    count(*) FILTER (event_name = 'order_confirmed') AS n_orders
FROM topic t
LEFT JOIN shop_users u ON u.id = t.id
LEFT JOIN topic_velocity USING (seq)
GROUP BY ALL
