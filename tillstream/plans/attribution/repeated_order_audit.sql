SELECT
    order_id,
    CASE
        WHEN count(DISTINCT [user_id]) > 1 THEN 'conflict'
        WHEN count(DISTINCT ts) > 1 THEN 'reconfirmed'
        ELSE 'resent'
    END AS kind,
    count(*) AS n_confirmations,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM topic
WHERE event_name = 'order_confirmed' AND order_id <> ''
GROUP BY order_id
HAVING count(*) > 1
