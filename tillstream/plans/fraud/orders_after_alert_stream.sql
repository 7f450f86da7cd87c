SELECT o.seq, o.user_id, o.order_id, count(*) AS n_alerts, max(a.ts) AS last_alert_ts
FROM topic o
JOIN topic_velocity a
    ON a.user_id = o.user_id AND a.ts BETWEEN o.ts - INTERVAL 30 MINUTES AND o.ts
WHERE o.event_name = 'order_confirmed' AND a.n_items >= 2
GROUP BY ALL
