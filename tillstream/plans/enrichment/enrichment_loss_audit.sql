SELECT
    user_id,
    CASE
        WHEN coalesce(user_id, '') = '' THEN 'no_user'
        WHEN id IS NULL THEN 'not_an_id'
        WHEN id IN (SELECT id FROM changes) THEN 'stale_snapshot'
        ELSE 'unknown'
    END AS reason,
    count(*) AS n_records,
    count(*) FILTER (event_name = 'order_confirmed') AS n_orders
FROM topic
ANTI JOIN shop_users USING (id)
GROUP BY user_id, id
