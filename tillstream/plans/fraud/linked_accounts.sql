WITH RECURSIVE reachable AS (
    SELECT user_id, user_id AS member FROM history
    WHERE event_name = 'order_confirmed' AND user_id <> ''
    UNION
    SELECT r.user_id, l.other FROM reachable r JOIN links l ON l.user_id = r.member
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY user_id
