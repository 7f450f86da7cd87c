SELECT seq, user_id, order_id, marketing_channel
FROM topic_orders
WHERE greatest(length(user_id), length(order_id), length(marketing_channel)) <= 50
