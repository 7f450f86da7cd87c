-- Patching an empty object leaves out the null members. Control characters that have no short
-- escape are spelled in upper-case hexadecimal.
SELECT
    seq,
    json_merge_patch('{}', json_object(
        'user_id', user_id,
        'birthdate', birthdate,
        'country_code', country_code,
        'web_user_agent', web_user_agent,
        'event_name', event_name,
        'page', page,
        'order_email', '[Redacted]'
    ))::VARCHAR AS value
FROM topic
JOIN shop_users USING (id)
