WITH steps AS (
    SELECT
        *,
        lag(event_name) OVER in_turn = 'order_confirmed'
            OR ts > lag(ts) OVER in_turn + INTERVAL 1 HOUR AS opens
    FROM topic
    WHERE user_id <> ''
        AND (event_name = 'order_confirmed' OR (event_name = 'add_to_cart' AND item_url <> ''))
    WINDOW in_turn AS (PARTITION BY user_id ORDER BY ts, seq)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts, seq) AS cart_no
    FROM steps
),
carts AS (
    SELECT
        arg_max(seq, (ts, seq)) AS last_seq, user_id, max(ts) AS last_ts,
        count(DISTINCT item_url) AS n_items
    FROM numbered
    WHERE event_name = 'add_to_cart'
    GROUP BY user_id, cart_no
)
FROM carts c
WHERE (SELECT max(ts) FROM topic) > last_ts + INTERVAL 1 HOUR AND NOT EXISTS (
    FROM steps o
    WHERE o.event_name = 'order_confirmed' AND o.user_id = c.user_id
        AND (o.ts, o.seq) > (last_ts, last_seq) AND o.ts <= last_ts + INTERVAL 1 HOUR
)
