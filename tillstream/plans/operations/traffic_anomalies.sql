WITH hours AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(ts)), date_trunc('hour', max(ts)), INTERVAL 1 HOUR
    )) AS event_hour
    FROM topic
),
counts AS (
    SELECT event_name, event_hour, count(seq) AS n_events
    FROM (SELECT *, unnest(['visit', 'add_to_cart', 'order_confirmed']) AS event_name FROM hours)
    LEFT JOIN (SELECT *, date_trunc('hour', ts) AS event_hour FROM topic)
        USING (event_name, event_hour)
    GROUP BY ALL
)
SELECT
    c.event_name, c.event_hour, c.n_events,
    median(p.n_events)::BIGINT AS baseline,
    CASE
        WHEN c.n_events < baseline / 2 THEN 'drop'
        WHEN c.n_events > baseline * 2 THEN 'spike'
        ELSE 'normal'
    END AS status
FROM (SELECT *, unnest(range(1, 8)) AS back FROM counts) c
JOIN counts p ON p.event_name = c.event_name AND p.event_hour = c.event_hour - to_days(back)
GROUP BY c.event_name, c.event_hour, c.n_events
HAVING count(*) = 7
