SELECT
    seq, ts, user_id, birthdate, country_code, web_user_agent, event_name, page,
    '[Redacted]' AS order_email
FROM topic
JOIN shop_users USING (id)
