SELECT id, birthdate, country_code, web_user_agent, change_id AS last_change_id
FROM changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_kind <> 'delete'
UNION ALL
SELECT id, birthdate, country_code, web_user_agent, NULL
FROM shop_users
ANTI JOIN changes USING (id)
