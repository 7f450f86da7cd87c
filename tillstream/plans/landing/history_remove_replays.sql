SELECT
    seq, ts, ts::DATE AS event_date, user_id, event_name, page, item_url, order_email, channel,
    order_id, n_copies
FROM history
JOIN (SELECT seq, count(*) AS n_copies FROM event_history GROUP BY seq) USING (seq)
