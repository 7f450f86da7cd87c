WITH steps AS (
    SELECT
        *,
        lag(event_name) OVER in_turn = 'order_confirmed'
            OR ts > lag(ts) OVER in_turn + INTERVAL 1 HOUR AS opens
    FROM history
    WHERE user_id <> ''
        AND (event_name = 'order_confirmed' OR (event_name = 'add_to_cart' AND item_url <> ''))
    WINDOW in_turn AS (PARTITION BY user_id ORDER BY ts, seq)
),
contents AS (
    SELECT DISTINCT
        user_id,
        count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts, seq) AS cart_no,
        item_url
    FROM steps
    QUALIFY event_name = 'add_to_cart'
),
counted AS (SELECT *, count(*) OVER (PARTITION BY item_url) AS n FROM contents)
SELECT
    a.item_url AS item_a, b.item_url AS item_b, count(*) AS n_carts,
    n_carts * (SELECT count(DISTINCT (user_id, cart_no)) FROM contents) / (a.n * b.n) AS lift
FROM counted a
JOIN counted b USING (user_id, cart_no)
WHERE a.item_url < b.item_url
GROUP BY a.item_url, b.item_url, a.n, b.n
HAVING n_carts >= 2
