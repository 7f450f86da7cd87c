WITH RECURSIVE visits AS MATERIALIZED (
    SELECT user_id, struct_pack(ts, seq, own_channel) AS visit FROM topic WHERE event_name = 'visit'
),
remembered AS (
    SELECT user_id, min(visit) AS touch FROM visits GROUP BY user_id
    UNION ALL
    SELECT v.user_id, min(visit)
    FROM remembered r
    JOIN visits v
        ON v.user_id IS NOT DISTINCT FROM r.user_id AND visit.ts > touch.ts + INTERVAL 7 DAYS
    GROUP BY v.user_id
)
SELECT
    o.seq, o.user_id, o.order_id,
    coalesce(touch.own_channel, 'organic') AS marketing_channel,
    touch.seq AS touch_seq
FROM topic o
LEFT JOIN remembered r
    ON r.user_id IS NOT DISTINCT FROM o.user_id
    AND (touch.ts, touch.seq) < (o.ts, o.seq) AND o.ts <= touch.ts + INTERVAL 7 DAYS
WHERE o.event_name = 'order_confirmed'
