SELECT
    country_code,
    string_split(web_user_agent, '/')[1] AS agent_family,
    count(*) AS n_adds,
    count(*) FILTER (n_items >= 2) AS n_alerts,
    count(DISTINCT id) AS n_users,
    count(DISTINCT id) FILTER (n_items >= 2) AS n_alerted_users
FROM history_velocity
JOIN shop_users USING (id)
GROUP BY ALL
