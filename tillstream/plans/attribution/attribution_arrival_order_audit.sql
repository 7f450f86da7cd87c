SELECT
    seq, user_id, order_id,
    coalesce(first_value(visited IGNORE NULLS) OVER by_event_time, 'organic') AS event_time_channel,
    coalesce(first_value(visited IGNORE NULLS) OVER by_arrival, 'organic') AS arrival_channel,
    event_time_channel <> arrival_channel AS differs
FROM (SELECT *, CASE WHEN event_name = 'visit' THEN own_channel END AS visited FROM topic)
WINDOW
    by_event_time AS (PARTITION BY user_id ORDER BY ts, seq),
    by_arrival AS (PARTITION BY user_id ORDER BY arrived_at, seq)
QUALIFY event_name = 'order_confirmed'
