WITH all_events AS (
    SELECT ts, seq, 0 AS origin, user_id, event_name, order_id, own_channel FROM history
    UNION ALL
    SELECT ts, seq, 1, user_id, event_name, order_id, own_channel FROM topic
),
confirmations AS (
    SELECT
        *,
        first_value(CASE WHEN event_name = 'visit' THEN own_channel END IGNORE NULLS)
            OVER (PARTITION BY user_id ORDER BY ts, seq, origin) AS first_channel
    FROM all_events
    QUALIFY event_name = 'order_confirmed' AND order_id <> ''
),
first_confirmations AS (
    FROM confirmations
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, seq, origin) = 1
),
booked AS (
    SELECT order_id, sum(amount_cents) AS cents FROM (SELECT DISTINCT * FROM order_values) GROUP BY 1
),
earned AS (
    SELECT
        coalesce(first_channel, 'organic') AS marketing_channel,
        count(*) AS n, count(cents) AS n_valued, sum(cents) AS cents
    FROM first_confirmations LEFT JOIN booked USING (order_id)
    GROUP BY 1
),
spent AS (
    SELECT coalesce(nullif(channel, ''), 'organic') AS marketing_channel, sum(cost_cents) AS cents
    FROM (SELECT DISTINCT * FROM channel_costs)
    GROUP BY 1
)
SELECT
    marketing_channel,
    coalesce(n, 0) AS n_orders,
    coalesce(n - n_valued, 0) AS n_unvalued,
    coalesce(earned.cents, 0)::BIGINT AS revenue_cents,
    coalesce(spent.cents, 0)::BIGINT AS cost_cents,
    revenue_cents - cost_cents AS net_cents,
    CASE WHEN cost_cents > 0 THEN revenue_cents / cost_cents END AS revenue_per_cost
FROM earned FULL JOIN spent USING (marketing_channel)
