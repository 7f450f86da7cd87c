WITH disorders AS (
    SELECT
        event_name,
        epoch_us(max(ts) OVER earlier) - epoch_us(ts) AS disorder
    FROM topic
    WINDOW earlier AS (
        PARTITION BY partition_id ORDER BY record_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    allowance_seconds,
    count(disorder) AS n_late,
    count(*) FILTER (event_name = 'visit') AS n_late_visits,
    count(*) FILTER (event_name = 'add_to_cart') AS n_late_adds,
    count(*) FILTER (event_name = 'order_confirmed') AS n_late_orders
FROM (SELECT unnest([0, 5, 60, 600, 3600, 86400]) AS allowance_seconds)
LEFT JOIN disorders ON disorder > allowance_seconds::BIGINT * 1000000
GROUP BY ALL
