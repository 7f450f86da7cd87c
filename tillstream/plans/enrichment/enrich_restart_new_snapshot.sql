WITH last_changes AS (
    FROM changes
    WHERE changed_at < TIMESTAMP '2024-02-26'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
),
snapshots AS (
    SELECT 1 AS run_no, * FROM shop_users
    UNION ALL BY NAME
    SELECT 2 AS run_no, * FROM shop_users ANTI JOIN last_changes USING (id)
    UNION ALL BY NAME
    SELECT 2 AS run_no, * FROM last_changes WHERE change_kind <> 'delete'
)
SELECT
    seq, run_no, user_id, birthdate, country_code, web_user_agent, event_name, page,
    '[Redacted]' AS order_email
FROM topic
JOIN snapshots USING (id)
WHERE (run_no = 1) = (arrived_at < TIMESTAMP '2024-02-26')
