SELECT
    o.seq, o.user_id, o.order_id, o.marketing_channel AS first_channel,
    coalesce(v.channel, 'organic') AS last_channel, v.seq AS last_seq
FROM history_orders o
LEFT JOIN (FROM history WHERE event_name = 'visit' AND own_channel <> 'organic') v
    ON v.user_id IS NOT DISTINCT FROM o.user_id
    AND (v.ts, v.seq) < (o.ts, o.seq) AND v.ts >= o.ts - INTERVAL 7 DAYS
QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY v.ts DESC, v.seq DESC) = 1
