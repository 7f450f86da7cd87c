SELECT detail, group_size, count(*) AS n_groups, sum(group_size)::BIGINT AS n_users
FROM (
    SELECT 'full' AS detail, count(*) AS group_size
    FROM shop_users GROUP BY birthdate, country_code, web_user_agent
    UNION ALL
    SELECT 'no_agent', count(*) FROM shop_users GROUP BY birthdate, country_code
    UNION ALL
    SELECT 'birth_year', count(*) FROM shop_users GROUP BY year(birthdate), country_code
)
GROUP BY ALL
