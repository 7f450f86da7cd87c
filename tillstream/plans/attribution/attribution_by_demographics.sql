SELECT
    (3 - bit_count(grouping(marketing_channel, country_code, birth_decade)))::INTEGER AS depth,
    marketing_channel, country_code, birth_decade,
    count(*) AS n_orders,
    count(DISTINCT buyer) AS n_buyers
FROM (
    SELECT
        marketing_channel, country_code, u.id AS buyer,
        (floor(year(birthdate) / 10) * 10)::INTEGER AS birth_decade
    FROM history_orders o
    LEFT JOIN shop_users u ON u.id = o.id
)
GROUP BY ROLLUP (marketing_channel, country_code, birth_decade)
HAVING n_orders > 0
