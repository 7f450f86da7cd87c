WITH RECURSIVE reachable AS (
    SELECT user_id, user_id AS member FROM history_orders WHERE user_id <> ''
    UNION
    SELECT r.user_id, l.other FROM reachable r JOIN links l ON l.user_id = r.member
),
groups AS (
    SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY user_id
)
SELECT
    seq, user_id, order_id, group_id, group_size,
    coalesce(first_value(visited IGNORE NULLS) OVER by_account, 'organic') AS account_channel,
    coalesce(first_value(visited IGNORE NULLS) OVER by_group, 'organic') AS group_channel
FROM (SELECT *, CASE WHEN event_name = 'visit' THEN own_channel END AS visited FROM history)
LEFT JOIN groups USING (user_id)
WINDOW
    by_account AS (PARTITION BY user_id ORDER BY ts, seq),
    by_group AS (PARTITION BY coalesce(group_id, user_id) ORDER BY ts, seq)
QUALIFY event_name = 'order_confirmed'
