SELECT
    seq, user_id, order_id,
    coalesce(
        first_value(CASE WHEN event_name = 'visit' THEN own_channel END IGNORE NULLS)
            OVER (PARTITION BY user_id ORDER BY arrived_at, seq),
        'organic'
    ) AS marketing_channel,
    greatest(length(user_id), length(order_id), length(marketing_channel)) <= 50 AS stored
FROM topic
QUALIFY event_name = 'order_confirmed'
