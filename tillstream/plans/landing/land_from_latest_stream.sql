SELECT
    seq,
    CASE WHEN arrived_at < TIMESTAMP '2024-02-26' THEN 1 ELSE 2 END AS run_no,
    ts, user_id, event_name, page, item_url, order_email, channel
FROM topic
WHERE arrived_at >= TIMESTAMP '2024-02-19'
