WITH firsts AS (
    SELECT user_id, ts, seq, own_channel
    FROM history
    WHERE event_name = 'visit'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) = 1
),
waits AS (
    SELECT v.own_channel, o.ts - v.ts AS wait, unnest([1, 3, 7, 14, 28]) AS memory_days
    FROM history o
    JOIN firsts v ON v.user_id IS NOT DISTINCT FROM o.user_id
    WHERE o.event_name = 'order_confirmed' AND (v.ts, v.seq) < (o.ts, o.seq)
)
SELECT
    own_channel AS marketing_channel,
    memory_days,
    count(*) FILTER (wait <= to_days(memory_days)) AS n_within,
    count(*) AS n_orders
FROM waits
GROUP BY ALL
