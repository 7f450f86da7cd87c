WITH marked AS (
    SELECT
        *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) + INTERVAL 30 MINUTES AS opens
    FROM topic
    WHERE user_id <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts, seq) AS session_no
    FROM marked
)
SELECT
    user_id, min(ts) AS started_at, max(ts) AS ended_at,
    count(*) AS n_events,
    count(*) FILTER (event_name = 'add_to_cart') AS n_adds,
    count(*) FILTER (event_name = 'order_confirmed') AS n_orders,
    arg_min(own_channel, (ts, seq)) FILTER (event_name = 'visit') AS entry_channel
FROM numbered
GROUP BY user_id, session_no
