WITH states AS (
    FROM changes
    UNION ALL BY NAME
    SELECT *, '-infinity'::TIMESTAMP AS changed_at, 'snapshot' AS change_kind FROM shop_users
)
SELECT
    seq, user_id, birthdate, country_code, web_user_agent, event_name, page,
    '[Redacted]' AS order_email
FROM topic
JOIN states USING (id)
WHERE changed_at <= ts
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_kind <> 'delete'
