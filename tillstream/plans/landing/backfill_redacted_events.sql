SELECT
    seq, ts, ts::DATE AS event_date, user_id, event_name, page, item_url,
    '[Redacted]' AS order_email, channel
FROM topic
