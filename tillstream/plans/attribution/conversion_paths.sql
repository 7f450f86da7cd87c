WITH turns AS (
    FROM touches
    QUALIFY channel IS DISTINCT FROM lag(channel) OVER (PARTITION BY order_seq ORDER BY ts, seq)
),
paths AS (
    SELECT user_id, string_agg(channel, ' > ' ORDER BY ts, seq) AS channel_path
    FROM turns
    GROUP BY user_id, order_seq
)
SELECT channel_path, count(*) AS n_orders, count(DISTINCT user_id) AS n_users
FROM paths
GROUP BY ALL
