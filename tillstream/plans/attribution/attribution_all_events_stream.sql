SELECT *, greatest(length(user_id), length(order_id), length(marketing_channel)) <= 50 AS stored
FROM (
    SELECT seq, t.user_id, t.order_id, coalesce(marketing_channel, own_channel) AS marketing_channel
    FROM topic t
    LEFT JOIN topic_orders USING (seq)
)
