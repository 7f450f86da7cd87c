SELECT
    marketing_channel,
    count(*) AS n_orders,
    count(*) FILTER (user_id IN (SELECT user_id FROM history_velocity WHERE n_items >= 5))
        AS n_suspect,
    n_orders - n_suspect AS n_clean,
    n_suspect / n_orders AS suspect_share
FROM history_orders
GROUP BY marketing_channel
