WITH weighed AS (
    SELECT
        channel,
        count(*) OVER same_order AS n,
        row_number() OVER (same_order ORDER BY ts, seq) AS place,
        pow(0.5, (epoch_us(order_ts) - epoch_us(ts)) / 604800e6) AS weight,
        order_seq
    FROM touches
    WINDOW same_order AS (PARTITION BY order_seq)
)
SELECT
    channel AS marketing_channel,
    count(*) AS n_touches,
    sum(1 / n) AS linear_credit,
    sum(CASE WHEN n <= 2 THEN 1 / n WHEN place IN (1, n) THEN 0.4 ELSE 0.2 / (n - 2) END)
        AS position_credit,
    sum(share) AS decay_credit
FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY order_seq) AS share FROM weighed)
GROUP BY ALL
