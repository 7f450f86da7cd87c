SELECT
    ts::DATE AS order_date, marketing_channel,
    count(*) AS n_confirmations,
    count(DISTINCT nullif(order_id, '')) AS n_orders,
    count(DISTINCT nullif(user_id, '')) AS n_buyers
FROM topic_orders
GROUP BY ALL
