WITH steps AS (
    SELECT user_id, event_name, own_channel, struct_pack(ts, seq) AS place
    FROM history
    WHERE user_id <> ''
),
visited AS (
    SELECT user_id, arg_min(own_channel, place) AS marketing_channel, min(place) AS entry
    FROM steps WHERE event_name = 'visit' GROUP BY user_id
),
carted AS (
    SELECT user_id, min(place) AS cart
    FROM steps JOIN visited USING (user_id)
    WHERE event_name = 'add_to_cart' AND place > entry GROUP BY user_id
),
ordered AS (
    SELECT user_id, min(place) AS purchase
    FROM steps JOIN carted USING (user_id)
    WHERE event_name = 'order_confirmed' AND place > cart GROUP BY user_id
)
SELECT
    marketing_channel, count(*) AS n_visited, count(cart) AS n_carted, count(purchase) AS n_ordered,
    median((epoch_us(purchase.ts) - epoch_us(entry.ts)) / 1e6) AS median_seconds_to_order
FROM visited
LEFT JOIN carted USING (user_id)
LEFT JOIN ordered USING (user_id)
GROUP BY ALL
