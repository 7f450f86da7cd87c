SELECT
    seq, t.ts, t.user_id, t.order_id,
    coalesce(o.marketing_channel, own_channel) AS marketing_channel,
    o.seq IS NOT NULL AS is_order
FROM topic t
LEFT JOIN topic_orders o USING (seq)
