SELECT seq, ts, user_id, event_name, page, item_url, order_email, channel
FROM topic
